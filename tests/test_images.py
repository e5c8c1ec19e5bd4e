import tracemalloc

import numpy as np
import pytest

from reefline.operators import imaging
from reefline.operators.png import DecodeError, decode_png_rgb, encode_png


def test_png_decoding_channels_and_errors():
    gray = np.full((3, 4), 100, dtype=np.uint8)
    assert (decode_png_rgb(encode_png(gray)) == 100).all()
    rgba = np.zeros((2, 2, 4), dtype=np.uint8)
    rgba[...] = (10, 20, 30, 40)
    out = decode_png_rgb(encode_png(rgba))
    assert out.shape == (2, 2, 3) and (out == (10, 20, 30)).all()
    data = encode_png(np.arange(48, dtype=np.uint8).reshape(4, 4, 3))
    with pytest.raises(DecodeError):
        decode_png_rgb(data[: len(data) // 2])
    with pytest.raises(DecodeError):
        decode_png_rgb(b"")
    with pytest.raises(DecodeError):
        decode_png_rgb(b'{"not": "an image"}')


def test_png_row_filters():
    """Sub, Up, Average and Paeth rows decode to the same pixels as filter 0."""
    import struct
    import zlib
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, size=(5, 6, 3), dtype=np.uint8)
    bpp, raw, prev = 3, b"", np.zeros(18, dtype=np.int32)
    for y, kind in enumerate([1, 2, 3, 4, 0]):
        line = img[y].reshape(-1).astype(np.int32)
        left = np.concatenate([np.zeros(bpp, dtype=np.int32), line[:-bpp]])
        up_left = np.concatenate([np.zeros(bpp, dtype=np.int32), prev[:-bpp]])
        if kind == 1:
            pred = left
        elif kind == 2:
            pred = prev
        elif kind == 3:
            pred = (left + prev) >> 1
        elif kind == 4:
            p = left + prev - up_left
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - up_left)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, up_left))
        else:
            pred = np.zeros_like(line)
        raw += bytes([kind]) + ((line - pred) & 0xFF).astype(np.uint8).tobytes()
        prev = line

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    png = (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", 6, 5, 8, 2, 0, 0, 0))
           + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))
    assert (decode_png_rgb(png) == img).all()


def test_tensor_normalization_fixture():
    img = np.zeros((1, 1, 3), dtype=np.uint8)
    img[0, 0] = (10, 20, 30)
    t = imaging.to_tensor(img).reshape(-1)
    assert t == pytest.approx([-1.946656, -1.685574, -1.281569], abs=1e-5)


def test_pixel_steps():
    rng = np.random.default_rng(0)
    img = rng.integers(0, 256, size=(7, 9, 3), dtype=np.uint8)
    assert (imaging.hflip(imaging.hflip(img)) == img).all()
    assert (imaging.vflip(imaging.vflip(img)) == img).all()
    assert (imaging.rotate(img, 0.0) == img).all()
    flat = np.full((5, 8, 3), 77, dtype=np.uint8)
    assert (imaging.resize(flat, 224, 224) == 77).all()
    assert imaging.resize(img, 224, 224).shape == (224, 224, 3)
    assert (imaging.adjust_brightness(flat, 1.2) == 92).all()
    assert (imaging.adjust_contrast(flat, 0.8) == 77).all()
    bright = imaging.color_jitter(img, 1.2, 1.0, True)
    assert np.abs(bright.astype(int) - np.clip(np.rint(img * 1.2), 0, 255)).max() <= 1
    assert imaging.grid_embedding(imaging.to_tensor(imaging.resize(img))).shape == (128,)


def test_resize_equals_full_weight_matrices():
    """Also where a photo is much larger than the result, and where it is a single pixel."""
    def weights(n, size):
        scale = n / size
        off = np.abs((np.arange(n) + 0.5 - (np.arange(size)[:, None] + 0.5) * scale) / max(scale, 1.0))
        full = np.clip(1.0 - off, 0.0, None)
        return full / full.sum(axis=1, keepdims=True)

    rng = np.random.default_rng(3)
    for height, width in [(1, 1), (17, 26), (40, 300), (611, 333)]:
        img = rng.integers(0, 256, size=(height, width, 3), dtype=np.uint8)
        across = np.einsum("ow,hwc->hoc", weights(width, 50), img)
        down = np.einsum("oh,hwc->owc", weights(height, 60), img)
        assert np.abs(imaging.resize(img, height, 50) - across).max() <= 0.5 + 1e-9
        assert np.abs(imaging.resize(img, 60, width) - down).max() <= 0.5 + 1e-9


def test_steps_on_bytes_equal_the_plain_formulas():
    img = np.random.default_rng(4).integers(0, 256, size=(30, 20, 3), dtype=np.uint8)
    values = img.astype(np.float64)
    gray = (values @ imaging.GRAY_WEIGHTS).mean()
    assert (imaging.adjust_brightness(img, 1.17) == np.clip(np.rint(values * 1.17), 0, 255)).all()
    assert (imaging.adjust_contrast(img, 0.83) == np.clip(np.rint(0.83 * values + 0.17 * gray), 0, 255)).all()
    assert imaging.to_tensor(img) == pytest.approx(imaging.to_tensor(img.astype(np.float32)))
    assert (imaging.adjust_brightness(values, 1.17) == imaging.adjust_brightness(img, 1.17)).all()


def test_tensors_leave_python_through_arrow(spark):
    """Pandas would turn each of a tensor's 150,528 floats into an object."""
    from reefline.operators import images as I
    img = np.random.default_rng(5).integers(0, 256, size=(5, 4, 3), dtype=np.uint8)
    rows = [(1, 5, 4, bytearray(img.tobytes())), (2, None, None, None)]
    made = I.transform_images(spark.createDataFrame(rows, "file_id long, height int, width int, pixels binary"),
                              ["resize", "tensor"], output="tensor", size=8)
    plan = made._jdf.queryExecution().executedPlan().toString()
    assert all("tensor" not in line for line in plan.splitlines() if "MapInPandas" in line)
    found = {r.file_id: r for r in made.collect()}
    assert found[1].tensor == pytest.approx(imaging.to_tensor(imaging.resize(img, 8, 8)).reshape(-1).tolist())
    assert (found[1].height, found[1].width, found[2].height, found[2].tensor) == (8, 8, None, None)


def test_grid_embedding_needs_little_beside_the_tensor():
    tensor = imaging.to_tensor(np.random.default_rng(5).integers(0, 256, (224, 224, 3), dtype=np.uint8))
    tracemalloc.start()
    found = imaging.grid_embedding(tensor)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    gray = tensor.astype(np.float64).mean(axis=0)
    slope = np.pad(np.abs(np.diff(gray, axis=1)), ((0, 0), (1, 0))) + np.pad(np.abs(np.diff(gray, axis=0)), ((1, 0), (0, 0)))
    cells = tensor.astype(np.float64).reshape(3, 4, 56, 4, 56)
    plain = [cells.mean(axis=(2, 4)).ravel(), cells.std(axis=(2, 4)).ravel(), slope.reshape(4, 56, 4, 56).mean(axis=(1, 3)).ravel()]
    assert np.allclose(found[:112], np.concatenate(plain), atol=1e-4)
    assert np.allclose(found[112:], np.histogram(gray, bins=16, range=(-2.2, 2.7))[0] / gray.size, atol=1e-3)
    assert peak < tensor.nbytes  # what is more than a core's cache holds makes tasks wait for memory
