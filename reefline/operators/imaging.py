"""Pixel-level image steps on numpy arrays (one image at a time).

These are the per-image helpers that the Spark image jobs
(``operators.images``) run inside Arrow-batched tasks.  Images are
``(height, width, 3)`` uint8 RGB arrays; tensors are channel-first float32.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Per-channel mean and standard deviation used to normalize image tensors
# (R, G, B), the usual values for encoders trained on natural photos.
CHANNEL_MEAN = (0.485, 0.456, 0.406)
CHANNEL_STD = (0.229, 0.224, 0.225)
# Luma weights of R, G and B for the mean gray of an image.
GRAY_WEIGHTS = (0.299, 0.587, 0.114)

MODEL_SIZE = 224
EMBEDDING_SIZE = 128


def raw_to_rgb(height: int, width: int, channels: int, data: bytes) -> np.ndarray:
    """Row-major interleaved 1, 3 or 4 channel bytes -> RGB (gray replicated, alpha dropped)."""
    if height == 0 or width == 0:
        return np.zeros((1, 1, 3), dtype=np.uint8)
    arr = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels == 1:
        return np.repeat(arr, 3, axis=2)
    return np.ascontiguousarray(arr[:, :, :3])


# Values resampled at a time, few enough for a core's own cache.
_BLOCK_VALUES = 1 << 14


@lru_cache(maxsize=256)
def _resample_taps(in_size: int, out_size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(taps, out)`` source positions and weights of an antialiased triangle (bilinear) filter."""
    scale = in_size / out_size
    support = max(scale, 1.0)
    centers = (np.arange(out_size) + 0.5) * scale
    first = np.maximum((centers - support + 0.5).astype(np.int64), 0)
    end = np.minimum((centers + support + 0.5).astype(np.int64), in_size)
    at = first + np.arange((end - first).max())[:, None]
    weights = np.where(at < end, np.clip(1.0 - np.abs((at + 0.5 - centers) / support), 0.0, None), 0.0)
    return np.minimum(at, in_size - 1), weights / weights.sum(axis=0)


def _resample_rows(img: np.ndarray, size: int) -> np.ndarray:
    """``img`` with ``size`` rows, each a weighted sum of the few source rows near it, rounded to bytes."""
    at, weights = _resample_taps(len(img), size)
    flat = img.reshape(len(img), -1).astype(np.float64)
    out = np.empty((size, flat.shape[1]), dtype=np.uint8)
    step = max(1, _BLOCK_VALUES // flat.shape[1])
    sums, terms = np.empty((2, step, flat.shape[1]))
    for start in range(0, size, step):
        part = slice(start, min(start + step, size))
        total, term = sums[:part.stop - start], terms[:part.stop - start]
        flat.take(at[0, part], axis=0, out=total, mode="clip")
        total *= weights[0, part, None]
        for rows, weight in zip(at[1:, part], weights[1:, part]):
            if weight.any():
                flat.take(rows, axis=0, out=term, mode="clip")
                term *= weight[:, None]
                total += term
        out[part] = np.rint(total, out=total)
    return out.reshape(size, *img.shape[1:])


def resize(img: np.ndarray, height: int = MODEL_SIZE, width: int = MODEL_SIZE) -> np.ndarray:
    """Antialiased bilinear resize to (height, width); aspect ratio is not kept.

    Horizontal pass first, rounded to bytes, then the vertical pass.
    """
    horiz = _resample_rows(img.transpose(1, 0, 2), width).transpose(1, 0, 2)
    return _resample_rows(horiz, height)


def hflip(img: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(img[:, ::-1, :])


def vflip(img: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(img[::-1, :, :])


def rotate(img: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate counter-clockwise about the center; nearest pixel, same size, black fill."""
    h, w = img.shape[:2]
    t = math.radians(degrees)
    cx, cy = w / 2.0, h / 2.0
    dx, dy = np.arange(w) + 0.5 - cx, (np.arange(h) + 0.5 - cy)[:, None]
    src_x = np.floor(math.cos(t) * dx - math.sin(t) * dy + cx).astype(np.int32)
    src_y = np.floor(math.sin(t) * dx + math.cos(t) * dy + cy).astype(np.int32)
    inside = (src_x >= 0) & (src_x < w) & (src_y >= 0) & (src_y < h)
    source = np.where(inside, src_y * np.int64(w) + src_x, h * w)  # the pixel after the last is black
    pixels = np.concatenate([img.reshape(h * w, -1), np.zeros((1, img.shape[2]), dtype=img.dtype)])
    return pixels.take(source, axis=0)


def _by_value(img: np.ndarray, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``change`` of every value; bytes are looked up in a table of all 256."""
    return change(np.arange(256, dtype=np.uint8)).take(img) if img.dtype == np.uint8 else change(img)


def _to_bytes(values: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(values), 0, 255).astype(np.uint8)


def adjust_brightness(img: np.ndarray, factor: float) -> np.ndarray:
    return _by_value(img, lambda values: _to_bytes(values.astype(np.float64) * factor))


def mean_gray(img: np.ndarray) -> float:
    return float(sum(weight * img[:, :, c].mean(dtype=np.float64) for c, weight in enumerate(GRAY_WEIGHTS)))


def adjust_contrast(img: np.ndarray, factor: float) -> np.ndarray:
    gray = mean_gray(img)
    return _by_value(img, lambda values: _to_bytes(factor * values.astype(np.float64) + (1.0 - factor) * gray))


def color_jitter(img: np.ndarray, brightness: float, contrast: float, brightness_first: bool) -> np.ndarray:
    if brightness_first:
        return adjust_contrast(adjust_brightness(img, brightness), contrast)
    return adjust_brightness(adjust_contrast(img, contrast), brightness)


def to_tensor(img: np.ndarray) -> np.ndarray:
    """Channel-first float32 of ``(p / 255 - mean_c) / std_c``."""
    tensor = np.empty((3, *img.shape[:2]), dtype=np.float32)
    tensor[...] = img.transpose(2, 0, 1)
    for plane, mean, std in zip(tensor, CHANNEL_MEAN, CHANNEL_STD):
        plane /= np.float32(255.0)
        plane -= np.float32(mean)
        plane /= np.float32(std)
    return tensor


# Limits of the 16 bins of gray values; the last bin includes its upper one.
_GRAY_LIMITS = np.linspace(-2.2, 2.7, 17, dtype=np.float32)


def grid_embedding(tensor: np.ndarray) -> np.ndarray:
    """Weight-free 128-value image representation of a normalized tensor.

    Per channel, the mean and standard deviation over a 4x4 grid (96 values);
    the mean gradient magnitude of the gray image over the grid (16); and a
    16-bin histogram of gray values (16).  Cells are taken one row of the
    grid at a time, which fits a core's own cache.
    """
    ys, xs = (np.linspace(0, size, 5).astype(int) for size in tensor.shape[1:])
    gray = np.add.reduce(tensor, axis=0)
    gray /= np.float32(len(tensor))
    above = [*(np.count_nonzero(gray >= limit) for limit in _GRAY_LIMITS[:-1]), np.count_nonzero(gray > _GRAY_LIMITS[-1])]
    means, stds, gradients = [], [], []
    for top, end in zip(ys, ys[1:]):
        grad = np.zeros_like(gray[top:end])
        np.abs(gray[top:end, 1:] - gray[top:end, :-1], out=grad[:, 1:])
        first = max(top, 1)  # the first line has none above it
        grad[first - top:] += np.abs(gray[first:end] - gray[first - 1:max(end - 1, 0)])
        for left, right in zip(xs, xs[1:]):
            cell = tensor[:, top:end, left:right]
            size = np.float32((end - top) * (right - left))
            mean = np.add.reduce(cell, axis=(1, 2), keepdims=True) / size
            off = (cell - mean).reshape(len(cell), -1)
            off *= off
            means.append(mean.reshape(-1))
            stds.append(np.sqrt(np.add.reduce(off, axis=1) / size))
            gradients.append(np.add.reduce(grad[:, left:right], axis=None) / size)
    return np.concatenate([np.stack(means, axis=1).reshape(-1), np.stack(stds, axis=1).reshape(-1), gradients,
                           -np.diff(above) / gray.size]).astype(np.float32)


@lru_cache(maxsize=2)
def _onnx_session(model: bytes):
    """The session of an ONNX model, created once per worker."""
    import onnxruntime

    return onnxruntime.InferenceSession(model, providers=["CPUExecutionProvider"])


@dataclass(frozen=True)
class OnnxEncoder:
    """An ONNX image encoder that carries its model to the workers."""
    model: bytes

    def __call__(self, tensor: np.ndarray) -> np.ndarray:
        session = _onnx_session(self.model)
        name = session.get_inputs()[0].name
        return session.run(None, {name: tensor[None, ...].astype(np.float32)})[0]


def embed(tensor: np.ndarray, encoder: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """128-value embedding by any encoder of normalized tensors, or the grid encoder."""
    values = np.asarray((encoder or grid_embedding)(tensor), dtype=np.float32).reshape(-1)
    if len(values) != EMBEDDING_SIZE:
        raise ValueError(f"the image encoder returned {len(values)} values, not {EMBEDDING_SIZE}")
    return values
