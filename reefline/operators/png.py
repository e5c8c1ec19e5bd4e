"""Small PNG decoder used inside image tasks.

The photos arrive as file bytes in a table column, not as files, so Spark's
file-based image source cannot read them.  PNG is simple enough to decode with
``zlib`` and numpy: this helper validates the chunk structure and CRCs (a
truncated file is rejected, not half-read), inflates the image data, undoes the
per-row filters and returns RGB pixels.  Gray, gray+alpha, RGB, RGBA and palette
images of every bit depth are supported, interlaced or not.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Interlaced images come as seven smaller ones: first column and row, then the steps to the next.
_PASSES = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class DecodeError(ValueError):
    """Raised with a short reason code when bytes are not a complete image."""

    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    while True:
        if pos + 8 > len(data):
            raise DecodeError("truncated")
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 8 + length
        if end + 4 > len(data):
            raise DecodeError("truncated")
        body = data[pos + 8:end]
        (crc,) = struct.unpack(">I", data[end:end + 4])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise DecodeError("bad_crc")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end + 4


def _unfilter(raw: np.ndarray, height: int, stride: int, bpp: int) -> np.ndarray:
    rows = raw.reshape(height, stride + 1)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        kind = int(rows[y, 0])
        line = rows[y, 1:].astype(np.int32)
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = np.cumsum(line.reshape(-1, bpp), axis=0).reshape(-1) & 0xFF
        elif kind == 2:
            cur = (line + prev) & 0xFF
        elif kind in (3, 4):
            cur = np.zeros(stride, dtype=np.int32)
            for x in range(0, stride, bpp):
                up = prev[x:x + bpp]
                left = cur[x - bpp:x] if x >= bpp else np.zeros(bpp, dtype=np.int32)
                if kind == 3:
                    pred = (left + up) >> 1
                else:
                    up_left = prev[x - bpp:x] if x >= bpp else np.zeros(bpp, dtype=np.int32)
                    p = left + up - up_left
                    pa, pb, pc = np.abs(p - left), np.abs(p - up), np.abs(p - up_left)
                    pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, up, up_left))
                cur[x:x + bpp] = (line[x:x + bpp] + pred) & 0xFF
        else:
            raise DecodeError("bad_filter")
        out[y] = cur
        prev = cur
    return out


def decode_png_rgb(data: bytes | None) -> np.ndarray:
    """Decode PNG bytes to an ``(height, width, 3)`` uint8 RGB array.

    Gray is replicated to three channels and alpha is dropped.  Raises
    ``DecodeError`` with reason ``empty``, ``unknown_format``, ``truncated``,
    ``bad_crc``, ``bad_data`` or ``unsupported``.
    """
    if not data:
        raise DecodeError("empty")
    if not data.startswith(SIGNATURE):
        raise DecodeError("unknown_format")
    header, palette, idat = None, None, []
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            if len(body) != 13:
                raise DecodeError("bad_data")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise DecodeError("bad_data")
    width, height, depth, color, _, _, interlace = header
    if depth not in (1, 2, 4, 8, 16) or interlace > 1 or color not in _CHANNELS or width == 0 or height == 0:
        raise DecodeError("unsupported")
    channels = _CHANNELS[color]
    passes = _PASSES if interlace else ((0, 0, 1, 1),)
    sizes = [(-(-(height - y) // dy), -(-(width - x) // dx)) for x, y, dx, dy in passes]
    strides = [-(-w * channels * depth // 8) for _, w in sizes]
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise DecodeError("bad_data") from exc
    lengths = [h * (stride + 1) if h > 0 and stride > 0 else 0 for (h, _), stride in zip(sizes, strides)]
    if not inflater.eof or len(raw) != sum(lengths):
        raise DecodeError("bad_data")
    pix, start = np.zeros((height, width, channels), np.uint8), 0
    for (x, y, dx, dy), (h, w), stride, length in zip(passes, sizes, strides, lengths):
        if length:
            rows = _unfilter(np.frombuffer(raw, np.uint8, length, start), h, stride, max(1, channels * depth // 8))
            pix[y::dy, x::dx] = _samples(rows, depth, color != 3)[:, :w * channels].reshape(h, w, channels)
            start += length
    if color == 0 or color == 4:
        return np.repeat(pix[:, :, :1], 3, axis=2)
    if color == 3:
        if palette is None or int(pix.max()) >= len(palette):
            raise DecodeError("bad_data")
        return palette[pix[:, :, 0]]
    return np.ascontiguousarray(pix[:, :, :3])


def _samples(rows: np.ndarray, depth: int, scale: bool) -> np.ndarray:
    """Rows of bytes as one 8-bit value for each sample; ``scale`` stretches fewer bits to 0-255."""
    if depth == 8:
        return rows
    if depth == 16:
        return rows[:, ::2]
    shifts = np.arange(8 - depth, -1, -depth)
    values = (rows[:, :, None] >> shifts & (1 << depth) - 1).reshape(len(rows), -1).astype(np.uint8)
    return values * np.uint8(255 // ((1 << depth) - 1)) if scale else values


def encode_png(pixels: np.ndarray, interlaced: bool = False) -> bytes:
    """Encode an ``(h, w)`` gray or ``(h, w, c)`` array (c = 1, 2, 3, 4) as PNG, filter 0.

    Arrays of 16-bit integers give 16 bits per channel, all others 8.
    """
    arr = np.asarray(pixels)
    depth = 16 if arr.dtype == np.uint16 else 8
    arr = arr.astype(">u2" if depth == 16 else np.uint8)
    if arr.ndim == 2:
        arr = arr[:, :, None]
    height, width, channels = arr.shape
    color = {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    parts = [arr[y::dy, x::dx] for x, y, dx, dy in _PASSES] if interlaced else [arr]
    raw = b"".join(b"\x00" + row.tobytes() for part in parts if part.size for row in part)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return (struct.pack(">I", len(body)) + kind + body
                + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF))

    ihdr = struct.pack(">IIBBBBB", width, height, depth, color, 0, 0, int(interlaced))
    return SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
