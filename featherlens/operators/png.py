"""A small PNG reader for decoding image bytes inside Spark tasks.

Spark's own `image` source decodes files on the JVM, but only from a path; image bytes that already sit
in a table column need decoding in the task that holds them. This reader covers every standard
kind of PNG, interlaced or not, and returns pixels as BGR bytes, the layout the image source uses.
Anything else, and any damaged file, gives None so that the caller can
record a decode error instead of failing the task.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
#: Bits per sample that each colour type allows.
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
#: First row, first column, row step and column step of each pass of an interlaced image.
_PASSES = ((0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1))


def _chunks(data: bytes):
    pos = len(PNG_SIGNATURE)
    end = len(data)
    while pos + 12 <= end:
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        ctype = data[pos + 4:pos + 8]
        body_end = pos + 8 + length
        if body_end + 4 > end:
            raise ValueError("chunk runs past the end of the file")
        body = data[pos + 8:body_end]
        (crc,) = struct.unpack(">I", data[body_end:body_end + 4])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise ValueError("bad chunk checksum")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = body_end + 4
    raise ValueError("no IEND chunk")


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    """Undo the row filters. A value needs its left, upper and upper left neighbours, so all values of one diagonal
    are worked out at once."""
    rows = raw[: height * (stride + 1)].reshape(height, stride + 1)
    kinds = rows[:, 0]
    if kinds.max() > 4:
        raise ValueError("unknown filter type")
    if not kinds.any():
        return rows[:, 1:]
    width = stride // bpp
    lines = rows[:, 1:].reshape(height, width, bpp)
    out = np.zeros((height + 1, width + 1, bpp), dtype=np.int16)  # with an empty row above and column to the left
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        by_left, by_up, by_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        nearest = np.where((by_left <= by_up) & (by_left <= by_corner), left, np.where(by_up <= by_corner, up, corner))
        guess = np.choose(kinds[y][:, None], [np.zeros_like(left), left, up, (left + up) >> 1, nearest])
        out[y + 1, x + 1] = (lines[y, x] + guess) & 0xFF
    return out[1:, 1:].astype(np.uint8).reshape(height, stride)


def _samples(raw: np.ndarray, height: int, width: int, channels: int, depth: int) -> tuple[np.ndarray, int]:
    """(height x width x channels samples, bytes read); of 16-bit samples the high byte."""
    stride = (width * channels * depth + 7) // 8
    size = height * (stride + 1)
    if raw.size < size:
        raise ValueError("pixel data ends early")
    lines = _unfilter(raw, height, stride, max(1, channels * depth // 8))
    if depth == 16:
        lines = lines.reshape(height, -1, 2)[:, :, 0]
    elif depth < 8:
        bits = np.unpackbits(lines, axis=1).reshape(height, -1, depth)
        lines = (bits << np.arange(depth - 1, -1, -1, dtype=np.uint8)).sum(axis=2, dtype=np.uint8)[:, :width * channels]
    return lines.reshape(height, width, channels), size


def decode_png(data: bytes | None) -> tuple[int, int, bytes] | None:
    """(height, width, BGR bytes row-major) of a complete PNG, or None if it cannot be decoded."""
    if not data or not data.startswith(PNG_SIGNATURE):
        return None
    try:
        header = None
        palette = None
        idat = []
        for ctype, body in _chunks(data):
            if ctype == b"IHDR":
                header = struct.unpack(">IIBBBBB", body)
            elif ctype == b"PLTE":
                palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
            elif ctype == b"IDAT":
                idat.append(body)
        if header is None:
            return None
        width, height, depth, color, _, _, interlace = header
        if interlace > 1 or depth not in _DEPTHS.get(color, ()) or width == 0 or height == 0:
            return None
        channels = _CHANNELS[color]
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
        pix = np.empty((height, width, channels), dtype=np.uint8)
        for y, x, down, right in _PASSES if interlace else ((0, 0, 1, 1),):
            part = pix[y::down, x::right]
            if part.size:
                part[:], size = _samples(raw, *part.shape, depth)
                raw = raw[size:]
        if color == 3:
            if palette is None or int(pix.max()) >= len(palette):
                return None
            rgb = palette[pix[:, :, 0]]
        elif color in (0, 4):
            if depth < 8:
                pix = pix * np.uint8(255 // (2**depth - 1))
            rgb = np.repeat(pix[:, :, :1], 3, axis=2)
        else:
            rgb = pix[:, :, :3]
        bgr = np.ascontiguousarray(rgb[:, :, ::-1])
        return height, width, bgr.tobytes()
    except (ValueError, zlib.error, struct.error):
        return None


def encode_png(pixels_bgr: np.ndarray) -> bytes:
    """Write an RGB PNG (filter 0) from an H x W x 3 BGR array; used to store crops losslessly as files."""
    h, w, _ = pixels_bgr.shape
    rgb = pixels_bgr[:, :, ::-1]
    raw = b"".join(b"\x00" + rgb[y].tobytes() for y in range(h))

    def chunk(ctype: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + ctype + body + struct.pack(">I", zlib.crc32(ctype + body) & 0xFFFFFFFF)

    return (PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))
