"""Pixel operators: the PNG reader against Spark's JVM image source, colour statistics against exact arithmetic."""

import os
import struct
import tempfile
import zlib
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featherlens import jobs
from featherlens.operators.pixels import _crop_batches, color_stats, decode_images
from featherlens.operators.png import decode_png, encode_png


def test_png_round_trip():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(7, 5, 3), dtype=np.uint8)
    h, w, data = decode_png(encode_png(img))
    assert (h, w) == (7, 5)
    assert np.array_equal(np.frombuffer(data, dtype=np.uint8).reshape(7, 5, 3), img)


def test_damaged_png_is_none():
    good = encode_png(np.zeros((4, 4, 3), dtype=np.uint8))
    assert decode_png(good) is not None
    assert decode_png(good[:-12]) is None          # no IEND
    assert decode_png(good[:40]) is None           # truncated inside a chunk
    assert decode_png(b"") is None
    assert decode_png(b"GIF89a....") is None
    assert decode_png(None) is None


def test_decoder_matches_jvm_image_source(spark, sf001):
    files = jobs._t(spark, sf001).image_files
    rows = files.select("path", "content").collect()
    folder = tempfile.mkdtemp(prefix="featherlens-png-")
    names = {}
    for i, r in enumerate(rows):
        name = f"img_{i:05d}.png"
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(bytes(r["content"]))
        names[name] = r["path"]
    jvm = spark.read.format("image").option("dropInvalid", False).load(folder).select(
        F.regexp_extract("image.origin", "([^/]*)$", 1).alias("name"), "image.height", "image.width",
        "image.nChannels", "image.data").collect()
    jvm_pixels = {}
    for r in jvm:
        if r["width"] is None or r["width"] < 0 or r["data"] is None:
            continue
        arr = np.frombuffer(bytes(r["data"]), dtype=np.uint8).reshape(r["height"], r["width"], r["nChannels"])
        if r["nChannels"] == 1:
            arr = np.repeat(arr, 3, axis=2)
        jvm_pixels[names[r["name"]]] = (r["height"], r["width"], arr[:, :, :3].tobytes())
    ours = {r["path"]: r for r in decode_images(files).collect()}
    assert len(jvm_pixels) > 0
    for path, r in ours.items():
        if path in jvm_pixels:
            h, w, data = jvm_pixels[path]
            assert not r["decode_error"], path
            assert (r["height"], r["width"]) == (h, w)
            assert bytes(r["pixels"]) == data, path
    # Everything the JVM decoder rejects, we reject too; truncated files are rejected by us even when
    # the JVM reader recovers their first rows.
    for path, r in ours.items():
        if path not in jvm_pixels:
            assert r["decode_error"], path


def _exact_stats(pixels):
    n = len(pixels)
    out = {}
    for i, c in enumerate("bgr"):
        vals = [p[i] for p in pixels]
        mean = Fraction(sum(vals), n)
        var = sum((Fraction(v) - mean) ** 2 for v in vals) / n
        out[f"{c}_mean"] = float(mean)
        out[f"{c}_std"] = float(var) ** 0.5
    hs, ss, vs = [], [], []
    for b, g, r in pixels:
        v, mn = max(r, g, b), min(r, g, b)
        s = 0 if v == 0 else int(Fraction(255 * (v - mn), v) + Fraction(1, 2))
        if v == mn:
            h = 0
        else:
            d = v - mn
            if v == r:
                deg = Fraction(60 * (g - b), d)
            elif v == g:
                deg = 120 + Fraction(60 * (b - r), d)
            else:
                deg = 240 + Fraction(60 * (r - g), d)
            if deg < 0:
                deg += 360
            h = int(deg / 2 + Fraction(1, 2))
            h = 0 if h == 180 else h
        hs.append(h)
        ss.append(s)
        vs.append(v)
    out.update(h_mean=float(Fraction(sum(hs), n)), s_mean=float(Fraction(sum(ss), n)), v_mean=float(Fraction(sum(vs), n)))
    return out


def test_color_stats_example():
    crop = np.array([[[0, 0, 255], [255, 0, 0]]], dtype=np.uint8)  # BGR: pure red, pure blue
    s = color_stats(crop)
    assert s["r_mean"] == 127.5 and s["b_mean"] == 127.5 and s["r_std"] == 127.5 and s["b_std"] == 127.5
    assert s["g_mean"] == 0 and s["g_std"] == 0
    assert (s["h_mean"], s["s_mean"], s["v_mean"]) == (60, 255, 255)


def test_color_stats_exact_on_random_crops():
    rng = np.random.default_rng(11)
    for _ in range(30):
        h, w = rng.integers(1, 6, size=2)
        crop = rng.integers(0, 256, size=(h, w, 3), dtype=np.uint8)
        crop[0, 0] = crop[0, 0, [0, 0, 0]]  # a grey pixel
        ours = color_stats(crop)
        exp = _exact_stats([tuple(int(x) for x in p) for p in crop.reshape(-1, 3)])
        for k, v in exp.items():
            assert ours[k] == pytest.approx(v, abs=1e-9), k


def test_crops_follow_windows(spark, sf001):
    crops = jobs.crop_regions_job(spark, sf001).collect()
    decoded = {r["path"]: r for r in jobs.decode_images(spark, sf001).collect()}
    boxes = {(r["path"], r["detection_id"]): r["bbox"] for r in jobs.box_overlays(spark, sf001)
             .select("path", "detection_id", F.array("x", "y", F.col("x") + F.col("w"), F.col("y") + F.col("h")).alias("bbox"))
             .collect()}
    assert crops
    for c in crops:
        d = decoded[c["path"]]
        x1, y1, x2, y2 = boxes[(c["path"], c["detection_id"])]
        if d["decode_error"]:
            assert not c["has_crop"] and c["crop"] is None
            continue
        W, H = d["width"], d["height"]
        win = [max(0, x1), max(0, y1), min(W, x2), min(H, y2)]
        if win[2] <= win[0] or win[3] <= win[1]:
            assert not c["has_crop"] and c["crop_box"] is None and c["crop"] is None
            continue
        assert c["has_crop"] and list(c["crop_box"]) == win
        img = np.frombuffer(bytes(d["pixels"]), dtype=np.uint8).reshape(H, W, 3)
        assert bytes(c["crop"]) == img[win[1]:win[3], win[0]:win[2]].tobytes()


def _png(pixels, depth, color, interlaced, kinds):
    """A PNG of samples (height x width x channels), its rows filtered with the given filter types in turn."""
    def chunk(name, body):
        return struct.pack(">I", len(body)) + name + body + struct.pack(">I", zlib.crc32(name + body))

    starts = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]
    data = b""
    for y, x, down, right in starts if interlaced else [(0, 0, 1, 1)]:
        part = pixels[y::down, x::right]
        if not part.size:
            continue
        step = max(1, part.shape[2] * depth // 8)
        above = None
        for n, row in enumerate(part):
            bits = "".join(f"{int(v):0{depth}b}" for v in row.ravel())
            line = int(bits.ljust(-(-len(bits) // 8) * 8, "0"), 2).to_bytes(-(-len(bits) // 8), "big")
            above = above or bytes(len(line))
            kind = kinds[n % len(kinds)]
            data += bytes([kind])
            for i, v in enumerate(line):
                a, b = line[i - step] if i >= step else 0, above[i]
                c = above[i - step] if i >= step else 0
                closest = min((a, b, c), key=lambda q: abs(a + b - c - q))
                data += bytes([(v - (0, a, b, (a + b) // 2, closest)[kind]) % 256])
            above = line
    palette = chunk(b"PLTE", bytes(range(3 * 2**depth))) if color == 3 else b""
    head = struct.pack(">IIBBBBB", pixels.shape[1], pixels.shape[0], depth, color, 0, 0, interlaced)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + palette + chunk(b"IDAT", zlib.compress(data)) + chunk(b"IEND", b"")


def test_every_kind_of_png_matches_jvm_image_source(spark, tmp_path):
    rng = np.random.default_rng(8)
    made = {}
    for color, channels, depths in ((0, 1, (1, 2, 4, 8)), (2, 3, (8,)), (3, 1, (1, 2, 4)), (6, 4, (8,))):
        for depth in depths:
            for interlaced in (0, 1):
                for height, width in ((1, 1), (3, 2), (13, 11)):
                    pixels = rng.integers(0, 2**depth, size=(height, width, channels))
                    name = f"{color}-{depth}-{interlaced}-{height}.png"
                    made[name] = _png(pixels, depth, color, interlaced, (4, 3, 2, 1, 0))
                    (tmp_path / name).write_bytes(made[name])
    rows = spark.read.format("image").load(str(tmp_path)).select("image.*").collect()
    assert len(rows) == len(made)
    for r in rows:
        height, width, data = decode_png(made[os.path.basename(r.origin)])
        theirs = np.frombuffer(bytes(r.data), dtype=np.uint8).reshape(r.height, r.width, r.nChannels)
        ours = np.frombuffer(data, dtype=np.uint8).reshape(height, width, 3)
        assert np.array_equal(ours, np.broadcast_to(theirs[:, :, :3], ours.shape)), r.origin


def test_records_are_handed_on_in_bounded_batches():
    """A task with many images does not gather the records of all of them, also when it keeps no pixels."""
    content = encode_png(np.zeros((4, 4, 3), dtype=np.uint8))
    boxes = [dict(detection_id=k, det_index=k, bbox=[0, 0, 2, 2]) for k in range(4)]
    images = pd.DataFrame([(f"{k}.png", content, boxes) for k in range(2000)], columns=["path", "content", "boxes"])
    sizes = [len(frame) for frame in _crop_batches(False, (), False)([images])]
    assert sum(sizes) == 8000 and max(sizes) <= 2200
