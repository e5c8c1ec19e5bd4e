"""Decoding photo bytes by what they hold, whatever the file is called."""

from __future__ import annotations

import numpy as np

from reefline.operators import jpeg, png
from reefline.operators.png import DecodeError


def photo_format(data: bytes) -> str:
    """``jpeg``, ``png``, ``png_interlaced`` or ``png_16bit``, from the first bytes; else ``unknown``."""
    if data.startswith(jpeg.SIGNATURE):
        return "jpeg"
    if not data.startswith(png.SIGNATURE) or len(data) < 29:
        return "unknown"
    if data[28]:
        return "png_interlaced"
    return "png_16bit" if data[24] == 16 else "png"


def decode_photo_rgb(data: bytes | None) -> np.ndarray:
    """Photo bytes to an ``(height, width, 3)`` uint8 RGB array; fails with a ``DecodeError``."""
    if data and data.startswith(jpeg.SIGNATURE):
        return jpeg.decode_jpeg_rgb(data)
    return png.decode_png_rgb(data)


__all__ = ["DecodeError", "decode_photo_rgb", "photo_format"]
