"""Small JPEG decoder used inside image tasks.

Photos held in a table column can't go through Spark's file-based image source.
This helper reads baseline and extended Huffman-coded JPEG, as cameras write it:
gray or YCbCr, with any chroma subsampling and restart markers.  Only the
entropy-coded symbols are read one by one; dequantizing, the inverse cosine
transform and the colours are whole-array steps.  Progressive and arithmetic
coding are reported as ``unsupported``.
"""

from __future__ import annotations

import numpy as np

from reefline.operators.png import DecodeError

SIGNATURE = b"\xff\xd8\xff"


def _zigzag() -> list[int]:
    """Places in an 8x8 block in the order of its diagonals, every other one upwards."""
    cells = [(y, x) for y in range(8) for x in range(8)]
    cells.sort(key=lambda c: (sum(c), c[0] if sum(c) % 2 else c[1]))
    return [8 * y + x for y, x in cells]


ZIGZAG = _zigzag()
_ANGLES = np.outer(2 * np.arange(8) + 1, np.arange(8)) * np.pi / 16
#: Row x, column u: the part of frequency u in sample x.
COSINES = np.cos(_ANGLES) * np.where(np.arange(8) == 0, np.sqrt(1 / 8), 0.5)


def _code_table(body: bytes) -> list[int]:
    """For every 16 bits, ``length * 256 + symbol`` of the code they start with; 0 for none."""
    table, code, place = np.zeros(1 << 16, np.int64), 0, 16
    for length in range(1, 17):
        for _ in range(body[length - 1]):
            start = code << (16 - length)
            table[start:start + (1 << (16 - length))] = length * 256 + body[place]
            code, place = code + 1, place + 1
        code <<= 1
    return table.tolist()


class _Bits:
    """Reads codes and numbers from entropy-coded bytes."""

    def __init__(self, data: bytes):
        self.data, self.size, self.place = data + bytes(8), 8 * len(data), 0

    def _window(self) -> int:
        """The next 32 bits."""
        byte = self.place >> 3
        return int.from_bytes(self.data[byte:byte + 5], "big") >> (8 - (self.place & 7)) & 0xFFFFFFFF

    def symbol(self, table: list[int]) -> int:
        found = table[self._window() >> 16]
        if not found or self.place >= self.size:
            raise DecodeError("bad_data")
        self.place += found >> 8
        return found & 255

    def number(self, bits: int) -> int:
        """A signed number of this many bits; those with a leading 0 are negative."""
        if not bits:
            return 0
        value = self._window() >> (32 - bits)
        self.place += bits
        return value if value >> (bits - 1) else value - (1 << bits) + 1


def _segments(data: bytes):
    """Marker, body and the place after it of each segment up to the scan's data."""
    place = 2
    while True:
        while data[place:place + 2] == b"\xff\xff":
            place += 1
        if place + 4 > len(data) or data[place] != 0xFF:
            raise DecodeError("truncated")
        length = int.from_bytes(data[place + 2:place + 4], "big")
        if place + 2 + length > len(data):
            raise DecodeError("truncated")
        yield data[place + 1], data[place + 4:place + 2 + length], place + 2 + length
        place += 2 + length


def _scan_parts(data: bytes, start: int) -> list[bytes]:
    """The scan's bytes between restart markers, without stuffed zeros; it must end with a marker."""
    parts, place = [], start
    while True:
        end = data.find(b"\xff", place)
        if end < 0 or end + 1 >= len(data):
            raise DecodeError("truncated")
        if data[end + 1] == 0:
            place = end + 2
        elif data[end + 1] == 0xFF:
            place = end + 1
        else:
            parts.append(data[start:end].replace(b"\xff\x00", b"\xff"))
            if not 0xD0 <= data[end + 1] <= 0xD7:
                return parts
            start = place = end + 2


def decode_jpeg_rgb(data: bytes) -> np.ndarray:
    """Decode JPEG bytes to an ``(height, width, 3)`` uint8 RGB array.

    Raises ``DecodeError`` with reason ``truncated``, ``bad_data`` or ``unsupported``.
    """
    quantizers, tables, frame, restart = {}, {}, None, 0
    for marker, body, after in _segments(data):
        if marker == 0xDB:
            while body:
                wide = body[0] >> 4
                values = np.frombuffer(body, ">u2" if wide else np.uint8, 64, 1)
                quantizers[body[0] & 15] = values.astype(np.float64)
                body = body[1 + 64 * (1 + wide):]
        elif marker == 0xC4:
            while body:
                size = 17 + sum(body[1:17])
                tables[body[0]] = _code_table(body[1:size])
                body = body[size:]
        elif marker in (0xC0, 0xC1):
            frame = body
        elif 0xC2 <= marker <= 0xCF:
            raise DecodeError("unsupported")
        elif marker == 0xDD:
            restart = int.from_bytes(body[:2], "big")
        elif marker == 0xDA:
            break
    if frame is None or frame[0] != 8 or frame[5] not in (1, 3) or body[0] != frame[5]:
        raise DecodeError("unsupported" if frame else "bad_data")
    height, width = (int.from_bytes(frame[i:i + 2], "big") for i in (1, 3))
    if not height or not width:
        raise DecodeError("bad_data")
    coding = {body[1 + 2 * i]: body[2 + 2 * i] for i in range(body[0])}
    try:
        planes = [(frame[i + 1] >> 4, frame[i + 1] & 15, quantizers[frame[i + 2]], tables[coding[frame[i]] >> 4],
                   tables[16 + (coding[frame[i]] & 15)]) for i in range(6, 6 + 3 * frame[5], 3)]
    except (KeyError, IndexError) as exc:
        raise DecodeError("bad_data") from exc
    if len(planes) == 1:
        planes = [(1, 1, *planes[0][2:])]
    across, down = max(p[0] for p in planes), max(p[1] for p in planes)
    units = -(-width // (8 * across)), -(-height // (8 * down))
    blocks = _coefficients(_scan_parts(data, after), planes, units[0] * units[1], restart)
    channels = []
    for (h, v, quantizer, _, _), found in zip(planes, blocks):
        scaled = np.zeros((len(found) // 64, 64))
        scaled[:, ZIGZAG] = found.reshape(-1, 64) * quantizer
        samples = COSINES @ scaled.reshape(-1, 8, 8) @ COSINES.T + 128
        plane = samples.reshape(units[1], units[0], v, h, 8, 8).transpose(0, 2, 4, 1, 3, 5).reshape(units[1] * v * 8, -1)
        if down % v or across % h:
            raise DecodeError("unsupported")
        plane = plane[:-(-height * v // down), :-(-width * h // across)]
        channels.append(_widened(_widened(plane, down // v).T, across // h).T[:height, :width])
    if len(channels) == 1:
        rgb = np.repeat(channels[0][:, :, None], 3, axis=2)
    else:
        y, blue, red = channels[0], channels[1] - 128, channels[2] - 128
        rgb = np.stack([y + 1.402 * red, y - 0.344136 * blue - 0.714136 * red, y + 1.772 * blue], axis=2)
    return np.clip(np.rint(rgb), 0, 255).astype(np.uint8)


def _widened(plane: np.ndarray, factor: int) -> np.ndarray:
    """``factor`` rows for each one, shaded linearly between the centres of neighbours."""
    if factor == 1:
        return plane
    centre = np.clip((np.arange(len(plane) * factor) + 0.5) / factor - 0.5, 0, len(plane) - 1)
    above = centre.astype(int)
    below, share = np.minimum(above + 1, len(plane) - 1), (centre - above)[:, None]
    return plane[above] * (1 - share) + plane[below] * share


def _coefficients(parts: list[bytes], planes: list[tuple], units: int, restart: int) -> list[np.ndarray]:
    """The quantized coefficients of each plane's blocks, in zigzag order."""
    places, values = [[] for _ in planes], [[] for _ in planes]
    counts = [0] * len(planes)
    per_part = restart or units
    if len(parts) * per_part < units:
        raise DecodeError("truncated")
    for number, part in enumerate(parts):
        bits, levels = _Bits(part), [0] * len(planes)
        for _ in range(min(per_part, units - number * per_part)):
            for plane, (h, v, _, first, others) in enumerate(planes):
                for _ in range(h * v):
                    start = 64 * counts[plane]
                    counts[plane] += 1
                    levels[plane] += bits.number(bits.symbol(first))
                    places[plane].append(start)
                    values[plane].append(levels[plane])
                    at = 1
                    while at < 64:
                        symbol = bits.symbol(others)
                        if not symbol & 15:
                            if symbol != 0xF0:
                                break
                            at += 16
                            continue
                        at += symbol >> 4
                        if at > 63:
                            raise DecodeError("bad_data")
                        places[plane].append(start + at)
                        values[plane].append(bits.number(symbol & 15))
                        at += 1
        if bits.place > bits.size:
            raise DecodeError("truncated")
    blocks = [np.zeros(64 * count) for count in counts]
    for block, place, value in zip(blocks, places, values):
        block[place] = value
    return blocks
