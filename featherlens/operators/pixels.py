"""Pixels: decoding image bytes, cutting detection crops and measuring their colour.

Python is entered only here, through Arrow-batched `mapInPandas`, once per image: the image is decoded
once and every one of its boxes is cut and measured in the same call. The boxes of an image travel as one
small array next to the compressed bytes, so the shuffle that brings them together moves compressed
files, never decoded pixels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.operators.png import decode_png
from featherlens.session import ship_package

DECODED_SCHEMA = "path string, height int, width int, pixels binary, decode_error boolean"

COLOR_FIELDS = ("r_mean", "g_mean", "b_mean", "r_std", "g_std", "b_std", "h_mean", "s_mean", "v_mean")

CROP_SCHEMA = (
    "path string, detection_id int, det_index int, bbox array<int>, image_width int, image_height int, has_crop boolean, "
    "crop_box array<int>, crop_width int, crop_height int, crop binary, "
    + ", ".join(f"{c} double" for c in COLOR_FIELDS)
)


def decode_images(images: DataFrame) -> DataFrame:
    """Decode `content` into height, width and BGR pixels; undecodable bytes give nulls and decode_error."""

    def decode_batches(batches):
        for pdf in batches:
            heights, widths, pixels, errors = [], [], [], []
            for content in pdf["content"]:
                decoded = decode_png(bytes(content) if content is not None else None)
                if decoded is None:
                    heights.append(None)
                    widths.append(None)
                    pixels.append(None)
                    errors.append(True)
                else:
                    heights.append(decoded[0])
                    widths.append(decoded[1])
                    pixels.append(decoded[2])
                    errors.append(False)
            yield pd.DataFrame({
                "path": pdf["path"],
                "height": pd.array(heights, dtype="Int32"),
                "width": pd.array(widths, dtype="Int32"),
                "pixels": pixels,
                "decode_error": errors,
            })

    ship_package(images.sparkSession)
    return images.select("path", "content").mapInPandas(decode_batches, DECODED_SCHEMA)


def color_stats(crop: np.ndarray) -> dict[str, float]:
    """RGB means and population deviations, and HSV means on OpenCV's 8-bit scale, of an H x W x 3 BGR crop.

    Per pixel V = max, S = 255 (V - min) / V, H = hue degrees / 2, each rounded half up in exact integer
    arithmetic, with H = 180 folded to 0.
    """
    px = crop.reshape(-1, 3).astype(np.int64)
    b, g, r = px[:, 0], px[:, 1], px[:, 2]
    v = px.max(axis=1)
    mn = px.min(axis=1)
    d = v - mn
    s = np.where(v == 0, 0, (510 * d + v) // np.maximum(2 * v, 1))
    num = np.where(
        v == r, 60 * (g - b) + np.where(g < b, 360 * d, 0),
        np.where(v == g, 120 * d + 60 * (b - r), 240 * d + 60 * (r - g)),
    )
    h = np.where(d == 0, 0, (num + d) // np.maximum(2 * d, 1))
    h = np.where(h == 180, 0, h)
    rf, gf, bf = r.astype(np.float64), g.astype(np.float64), b.astype(np.float64)
    return {
        "r_mean": float(rf.mean()), "g_mean": float(gf.mean()), "b_mean": float(bf.mean()),
        "r_std": float(rf.std()), "g_std": float(gf.std()), "b_std": float(bf.std()),
        "h_mean": float(h.mean()), "s_mean": float(s.mean()), "v_mean": float(v.mean()),
    }


def clamped_box(bbox, width: int, height: int) -> list[int] | None:
    """The part of a box inside the image; None if nothing of it is."""
    if bbox is None or len(bbox) != 4 or any(c is None for c in bbox):
        return None
    x1, y1, x2, y2 = (int(c) for c in bbox)
    cx1, cy1, cx2, cy2 = max(0, x1), max(0, y1), min(width, x2), min(height, y2)
    if cx2 <= cx1 or cy2 <= cy1:
        return None
    return [cx1, cy1, cx2, cy2]


_CROP_COLUMNS = ("image_width", "image_height", "has_crop", "crop_box", "crop_width", "crop_height", "crop",
                 *COLOR_FIELDS)


#: Bytes of records and crops that a task gathers before it hands them on, and what a record takes without its crop.
CHUNK_BYTES, RECORD_BYTES = 8 << 20, 4000


def _crop_batches(keep_pixels: bool, carry: tuple[str, ...], colors: bool):
    columns = ("path", "detection_id", "det_index", "bbox", *carry, *_CROP_COLUMNS)

    def framed(out: dict[str, list]) -> pd.DataFrame:
        frame = {c: pd.Series(v, dtype=object) for c, v in out.items()}
        for c in ("detection_id", "det_index", "image_width", "image_height", "crop_width", "crop_height"):
            frame[c] = pd.array(out[c], dtype="Int32")
        for c in COLOR_FIELDS:
            frame[c] = pd.Series(out[c], dtype="float64")
        return pd.DataFrame(frame)

    def crop_batches(batches):
        for pdf in batches:
            out, held = {k: [] for k in columns}, 0
            for path, content, boxes in zip(pdf["path"], pdf["content"], pdf["boxes"]):
                decoded = None
                if any(box["bbox"] is not None for box in boxes):
                    decoded = decode_png(bytes(content) if content is not None else None)
                if decoded is not None:
                    height, width, data = decoded
                    image = np.frombuffer(data, dtype=np.uint8).reshape(height, width, 3)
                held += len(boxes) * RECORD_BYTES
                for box in boxes:
                    out["path"].append(path)
                    for c in ("detection_id", "det_index", "bbox", *carry):
                        out[c].append(box[c])
                    if box["bbox"] is None:
                        # A record without a box (no detection) has no crop to speak of.
                        for c in _CROP_COLUMNS:
                            out[c].append(None)
                        continue
                    window = clamped_box(box["bbox"], width, height) if decoded is not None else None
                    out["image_width"].append(width if decoded is not None else None)
                    out["image_height"].append(height if decoded is not None else None)
                    out["has_crop"].append(window is not None)
                    out["crop_box"].append(window)
                    if window is None:
                        for c in ("crop_width", "crop_height", "crop", *COLOR_FIELDS):
                            out[c].append(None)
                        continue
                    x1, y1, x2, y2 = window
                    crop = image[y1:y2, x1:x2, :]
                    out["crop_width"].append(x2 - x1)
                    out["crop_height"].append(y2 - y1)
                    out["crop"].append(np.ascontiguousarray(crop).tobytes() if keep_pixels else None)
                    stats = color_stats(crop) if colors else dict.fromkeys(COLOR_FIELDS)
                    for c, val in stats.items():
                        out[c].append(val)
                    held += crop.size if keep_pixels else 0
                if held > CHUNK_BYTES:
                    yield framed(out)
                    out, held = {k: [] for k in columns}, 0
            yield framed(out)

    return crop_batches


def crop_regions(images: DataFrame, boxes: DataFrame, keep_pixels: bool = True,
                 carry: tuple[str, ...] = (), colors: bool = True) -> DataFrame:
    """Cut every box of `boxes` (path, detection_id, det_index, bbox) out of its image and measure its colour.

    One row per row of `boxes` whose image is in `images` (path, content); `carry` columns of `boxes` pass
    through unchanged. The window is the box clamped to [0, width) x [0, height); an empty window or an
    undecodable image gives no crop (has_crop false, null pixels and statistics), and a row without a
    box gets null crop columns. Crop pixels are row-major BGR, 3 bytes each. The rows of one image travel
    together as one small array, so each image is decoded once. Without `colors`, colours are not measured and stay null.
    """
    types = dict((f.name, f.dataType.simpleString()) for f in boxes.schema.fields)
    carry = tuple(c for c in carry if c not in ("path", "detection_id", "det_index", "bbox"))
    schema = ", ".join(["path string", "detection_id int", "det_index int", "bbox array<int>"]
                       + [f"`{c}` {types[c]}" for c in carry]) + ", " + CROP_SCHEMA.split("bbox array<int>, ", 1)[1]
    per_image = boxes.groupBy("path").agg(
        F.collect_list(F.struct("detection_id", "det_index", "bbox", *carry)).alias("boxes"))
    ship_package(images.sparkSession)
    joined = images.select("path", "content").join(per_image, "path")
    return joined.mapInPandas(_crop_batches(keep_pixels, tuple(carry), colors), schema)
