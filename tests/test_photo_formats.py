"""Photo decoding against the JVM's own encoders and decoders."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reefline.operators import images as I
from reefline.operators.formats import DecodeError, decode_photo_rgb, photo_format
from reefline.operators.png import encode_png


def smooth_photo(height, width, seed=0):
    """A made-up photo with soft colours, as lossy formats expect."""
    waves = np.random.default_rng(seed).uniform(0.1, 0.5, (3, 2))
    y, x = np.mgrid[:height, :width]
    return np.stack([127 + 120 * np.sin(a * y + b * x) for a, b in waves], axis=2).astype(np.uint8)


def jvm_photo(spark, pixels, path, kind, interlaced=False, quality=None):
    """Writes a photo with the JVM's encoder."""
    jvm = spark._jvm
    height, width = pixels.shape[:2]
    gray = pixels.ndim == 2
    image = jvm.java.awt.image.BufferedImage(width, height, 10 if gray else 1)
    for y in range(height):
        for x in range(width):
            r, g, b = (int(pixels[y, x]),) * 3 if gray else map(int, pixels[y, x])
            if gray:
                image.getRaster().setSample(x, y, 0, r)
            else:
                image.setRGB(x, y, r << 16 | g << 8 | b)
    writer = jvm.javax.imageio.ImageIO.getImageWritersByFormatName(kind).next()
    settings = writer.getDefaultWriteParam()
    if interlaced:
        settings.setProgressiveMode(1)
    if quality:
        settings.setCompressionMode(2)
        settings.setCompressionQuality(quality)
    out = jvm.javax.imageio.ImageIO.createImageOutputStream(jvm.java.io.File(str(path)))
    writer.setOutput(out)
    writer.write(None, jvm.javax.imageio.IIOImage(image, None, None), settings)
    out.close()
    return path.read_bytes()


@pytest.mark.parametrize("shape", [(8, 8), (17, 23), (40, 33), (1, 1)])
@pytest.mark.parametrize("quality", [0.95, 0.6])
def test_jpeg_equals_the_jvms_decoder(spark, tmp_path, shape, quality):
    photo = smooth_photo(*shape)
    for name, pixels in (("colour", photo), ("gray", photo[:, :, 0])):
        data = jvm_photo(spark, pixels, tmp_path / f"{name}.jpg", "jpg", quality=quality)
        assert photo_format(data) == "jpeg"
        decoded = decode_photo_rgb(data)
        row = spark.read.format("image").load(str(tmp_path / f"{name}.jpg")).select("image.*").first()
        expected = np.frombuffer(row["data"], np.uint8).reshape(*shape, row["nChannels"])[:, :, ::-1]
        # The JVM smooths subsampled colours between blocks, so single pixels differ a little.
        assert np.abs(decoded.astype(int) - expected).mean() < (2.5 if name == "colour" else 0.6)
        for cut in (3, len(data) // 2, len(data) - 2):
            with pytest.raises(DecodeError):
                decode_photo_rgb(data[:cut])


def test_progressive_jpeg_is_reported(spark, tmp_path):
    with pytest.raises(DecodeError) as error:
        decode_photo_rgb(jvm_photo(spark, smooth_photo(9, 9), tmp_path / "p.jpg", "jpg", interlaced=True))
    assert error.value.reason == "unsupported"


@pytest.mark.parametrize("shape", [(1, 1), (2, 5), (9, 8), (30, 17)])
def test_interlaced_and_deep_png(spark, tmp_path, shape):
    photo = np.random.default_rng(2).integers(0, 256, (*shape, 3)).astype(np.uint8)
    data = jvm_photo(spark, photo, tmp_path / "a.png", "png", interlaced=True)
    assert photo_format(data) == "png_interlaced"
    assert np.array_equal(decode_photo_rgb(data), photo)
    assert np.array_equal(decode_photo_rgb(encode_png(photo, interlaced=True)), photo)
    deep = encode_png(photo.astype(np.uint16) * 257)
    assert photo_format(deep) == "png_16bit"
    assert np.array_equal(decode_photo_rgb(deep), photo)


def test_few_bits_per_pixel(spark, tmp_path):
    jvm = spark._jvm
    image = jvm.java.awt.image.BufferedImage(11, 3, 12)  # black and white, one bit each
    expected = np.random.default_rng(1).integers(0, 2, (3, 11)) * 255
    for y, x in zip(*np.nonzero(expected)):
        image.setRGB(int(x), int(y), 0xFFFFFF)
    jvm.javax.imageio.ImageIO.write(image, "png", jvm.java.io.File(str(tmp_path / "b.png")))
    assert np.array_equal(decode_photo_rgb((tmp_path / "b.png").read_bytes())[:, :, 0], expected)


def test_table_of_mixed_formats(spark, tmp_path):
    photo = smooth_photo(12, 20)
    jpeg = jvm_photo(spark, photo, tmp_path / "c.jpg", "jpg", quality=0.95)
    rows = [(1, "a.png", jpeg), (2, "b.jpg", encode_png(photo)), (3, "c.jpg", jpeg[:200]), (4, "d.jpg", b"no photo"),
            (5, "e.jpg", b""), (6, "f.jpg", None), (6, "f.jpg", None)]
    stored = spark.createDataFrame(rows, "file_id long, path string, content binary")
    decoded = I.decode_images(stored)
    found = {r["file_id"]: r for r in I.decoded_only(decoded).collect()}
    assert sorted(found) == [1, 2]
    assert {(r["height"], r["width"], r["format"]) for r in found.values()} == {(12, 20, "jpeg"), (12, 20, "png")}
    assert bytes(found[2]["pixels"]) == photo.tobytes()
    reasons = {r["file_id"]: r["reason"] for r in I.undecodable(decoded).collect()}
    assert reasons == {3: "truncated", 4: "unknown_format", 5: "empty", 6: "empty"}
    assert I.decode_images(stored.where(F.lit(False))).count() == 0
