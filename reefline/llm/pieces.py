"""Byte-level token ids of many texts, encoding each distinct word once.

Running prose repeats its words, and a byte-level BPE never merges across the
start of a white-space run.  Texts are therefore cut before single spaces and
line breaks, the distinct pieces of a batch are encoded together, and the ids of
each text gathered from them.  The result equals encoding the whole texts.
"""

from __future__ import annotations

import ctypes
import json
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The split pattern of the GPT-2 family of byte-level vocabularies.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                      r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Marks the cuts while a batch is split; texts that hold it are encoded whole.
_CUT = "\x1f"
#: White space as regular expressions see it, and the control characters near it.
_SPACE = r"[\s\v\x1c-\x1f\x{85}\p{Z}]"
_NO_SPACE = r"[^\s\v\x1c-\x1f\x{85}\p{Z}]"
#: Pieces whose ids are gathered at a time: few enough for the CPU's caches.
_GATHER_PIECES = 20_000
#: Bytes of text a worker splits into words at a time, or one longer text.
TEXT_BYTES = 1 << 22
#: Bytes of text encoded at a time, or one longer text: its pieces and ids take about twenty times as much.
ENCODED_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _malloc_trim():
    """The C library's function that returns freed memory to the system, where it has one."""
    try:
        return ctypes.CDLL(None).malloc_trim
    except (AttributeError, OSError, TypeError):
        return None


def text_parts(rows: pa.RecordBatch | pa.Array, texts: pa.Array,
               size: int | None = None) -> Iterator[pa.RecordBatch | pa.Array]:
    """``rows`` in parts whose ``texts`` have a bounded size, ``TEXT_BYTES`` if none is given.

    Memory that is kept for later use is returned at the end: workers live on, and what they
    hold adds up from one job to the next.
    """
    total = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64))
    start = 0
    while start < len(texts):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + (size or TEXT_BYTES), "right")))
        # A copy, as Arrow's string functions misread a slice that was cast.
        yield rows.take(pa.array(np.arange(start, end)))
        start = end
    pa.default_memory_pool().release_unused()
    if trim := _malloc_trim():
        trim(0)


class ByteLevelEncoder:
    """Ids of a byte-level BPE vocabulary, given as a ``tokenizers`` JSON file.

    ``tiktoken`` encodes the distinct pieces from the file's own vocabulary and
    returns the same ids as ``tokenizers``, several times faster.  Texts with
    special tokens or longer white-space runs at a cut go to ``tokenizers``.
    """

    def __init__(self, path: str):
        import tiktoken

        self._path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self._special = [t["content"] for t in spec["added_tokens"]]
        byte_of = _byte_of_symbol()
        ranks = {bytes(byte_of[c] for c in token): rank
                 for token, rank in spec["model"]["vocab"].items() if token not in self._special}
        self._fast = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN,
                                       mergeable_ranks=ranks, special_tokens={})
        self._bytes_of_id = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._bytes_of_id[rank] = len(token)

    @cached_property
    def _tokenizer(self):
        """Loaded for the first text that needs it, as most workers meet none."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self._path)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers, in order."""
        for part in text_parts(texts, texts, ENCODED_BYTES):
            yield from self._encode_part(part)

    def _encode_part(self, texts: pa.Array) -> Iterator[np.ndarray]:
        texts = texts.cast(pa.large_string()).fill_null("")
        whole = pc.match_substring(texts, _CUT)
        for special in self._special:
            whole = pc.or_(whole, pc.match_substring(texts, special))
        marked = pc.replace_substring(pc.replace_substring(texts, " ", _CUT + " "), "\n", _CUT + "\n")
        pieces = pc.split_pattern(marked, _CUT)
        ends = pieces.offsets.to_numpy()
        coded = pieces.values.dictionary_encode()
        index = coded.indices.to_numpy()
        ids, start, count = self._encode_pieces(coded.dictionary)
        whole = whole.to_numpy(zero_copy_only=False)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + _GATHER_PIECES, "right")) - 1)
            part = index[ends[first]:ends[last]]
            n = np.maximum(count[part], 0)
            stop = np.concatenate([[0], np.cumsum(n)])
            flat = ids[np.repeat(start[part] - stop[:-1], n) + np.arange(stop[-1])]
            unsafe = np.concatenate([[0], np.cumsum(count[part] < 0)])
            for row in range(first, last):
                a, b = ends[row] - ends[first], ends[row + 1] - ends[first]
                if whole[row] or unsafe[b] > unsafe[a]:
                    encoding = self._tokenizer.encode(texts[row].as_py(), add_special_tokens=False)
                    yield np.array(encoding.ids, np.uint32)
                else:
                    yield flat[stop[a]:stop[b]]
            first = last

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, with each piece's first position and its number of ids.

        The number is -1 for a piece whose ids depend on the white space around it.
        """
        unsafe = pc.match_substring_regex(pieces, f"^(?s:.){_SPACE}|{_SPACE}$")
        # A text's first word has no white space before it.  It gets a line
        # break, which is a token of its own and is left out again.
        bare = pc.and_not(pc.match_substring_regex(pieces, f"^{_NO_SPACE}"), unsafe)
        led = pc.replace_substring_regex(pieces, "^", "\n")
        joined = pc.if_else(unsafe, "", pc.if_else(bare, led, pieces))
        ids = self._fast.encode_to_numpy("".join(joined.to_pylist()), disallowed_special=())
        token_ends = np.cumsum(self._bytes_of_id[ids])
        piece_ends = np.cumsum(pc.binary_length(joined).to_numpy())
        stop = np.searchsorted(token_ends, piece_ends, "right")
        start = np.concatenate([[0], stop])[:-1] + bare.to_numpy(zero_copy_only=False)
        return ids, start, np.where(unsafe.to_numpy(zero_copy_only=False), -1, stop - start)


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable character.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from code point 256 on, in order.
    """
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The encoder of this Python worker, which later tasks reuse."""
    return ByteLevelEncoder(path)
