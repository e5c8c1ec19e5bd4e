"""Suffix arrays of byte strings by induced sorting, and their common prefixes.

Many strings are sorted at once, each followed by a 0 byte that counts as a symbol of its
own.  The steps are those of linear induced sorting; each moves whole arrays:

- every suffix is smaller or larger than the next one; a smaller one after a larger one is
  a leftmost-smaller suffix;
- the substrings between these are sorted by inducing, and named by their order;
- where names repeat, the suffixes of the string of names are sorted recursively, each
  call on names of twice as many substrings;
- the sorted leftmost-smaller suffixes induce the order of all others, one pass over the
  256 buckets of first bytes for the larger suffixes and one back for the smaller ones.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 256


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; within a run of one byte, as at its end."""
    differs = np.flatnonzero(text[:-1] != text[1:])
    smaller = np.ones(len(text), bool)
    runs = np.diff(np.concatenate([[-1], differs]))
    smaller[:runs.sum()] = np.repeat(text[differs] < text[differs + 1], runs)
    return smaller


def _place(array: np.ndarray, free: np.ndarray, suffixes: np.ndarray, text: np.ndarray, step: int) -> None:
    """Puts suffixes in the next free places of their buckets, upwards or downwards."""
    symbols = text[suffixes]
    order = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=SYMBOLS)
    rank = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    array[free[symbols[order]] + step * rank] = suffixes[order]
    free += step * counts


def _induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that the ``leftmost`` ones, grouped by first byte, lead to."""
    counts = np.bincount(text, minlength=SYMBOLS)
    ends = np.cumsum(counts)
    starts = ends - counts
    array = np.zeros(len(text), np.int64)
    used = np.flatnonzero(counts)
    groups = np.searchsorted(text[leftmost], np.arange(SYMBOLS + 1))

    larger_end = starts.copy()
    for symbol in used:
        onward, first = [], starts[symbol]
        while first < larger_end[symbol]:  # runs of this byte lead to the same bucket again
            before = array[first:larger_end[symbol]] - 1
            before = before[(before >= 0)]
            before = before[~smaller[before]]
            same = text[before] == symbol
            onward.append(before[~same])
            first, last = larger_end[symbol], larger_end[symbol] + same.sum()
            array[first:last] = before[same]
            larger_end[symbol] = last
        before = leftmost[groups[symbol]:groups[symbol + 1]] - 1
        _place(array, larger_end, np.concatenate([*onward, before[before >= 0]]), text, 1)

    free = ends - 1
    for symbol in used[::-1]:
        onward, last = [], ends[symbol] - 1
        while last > free[symbol]:
            before = array[free[symbol] + 1:last + 1][::-1] - 1
            before = before[before >= 0]
            before = before[smaller[before]]
            same = text[before] == symbol
            onward.append(before[~same])
            last, first = free[symbol], free[symbol] - same.sum()
            array[first + 1:last + 1] = before[same][::-1]
            free[symbol] = first
        before = array[starts[symbol]:larger_end[symbol]][::-1] - 1
        before = before[before >= 0]
        _place(array, free, np.concatenate([*onward, before[smaller[before]]]), text, -1)
    array[0] = len(text) - 1  # the last byte follows from no other suffix
    return array


def _names(text: np.ndarray, leftmost: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Names of the leftmost-smaller substrings, rising in their ``order``; equal ones share a name."""
    length = np.diff(np.concatenate([leftmost, [len(text) - 1]])) + 1
    place = np.searchsorted(leftmost, order)
    new = np.ones(len(order), bool)
    new[1:] = (length[place[1:]] != length[place[:-1]]) | (text[order[1:]] == 0)
    open_ones, offset = np.flatnonzero(~new), 0
    while len(open_ones):
        differs = text[order[open_ones] + offset] != text[order[open_ones - 1] + offset]
        new[open_ones[differs]] = True
        offset += 1
        open_ones = open_ones[~differs & (length[place[open_ones]] > offset)]
    names = np.zeros(len(order), np.int64)
    names[place] = np.cumsum(new)
    return names


def _ranks(names: np.ndarray, width: int = 1) -> np.ndarray:
    """The rank of each suffix of ``names``, which tell apart stretches of ``width`` substrings."""
    if names.max() == len(names):
        return names
    following = np.zeros_like(names)
    following[:-width] = names[width:]
    _, ranks = np.unique(names * (len(names) + 1) + following, return_inverse=True)
    return _ranks(ranks + 1, 2 * width)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start of each suffix in sorted order.

    ``text`` holds bytes, with a 0 after each string and so at its end.  Suffixes that are
    equal up to the ends of their strings are in some order that all longer ones agree with.
    """
    smaller = _is_smaller(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    order = _induced(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    order = order[is_leftmost[order]]
    ranks = _ranks(_names(text, leftmost, order))
    return _induced(text, smaller, leftmost[np.argsort(ranks)])


def common_prefixes(text: np.ndarray, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order, the one sorted before it and the length they share.

    Where the bytes before both are the same, the length is one less than that of the
    suffix before.  All others are compared, eight bytes at a time.
    """
    size = len(text)
    previous = np.full(size, size - 1)
    previous[array[1:]] = array[:-1]
    ends = np.flatnonzero(text == 0)
    left = np.repeat(ends, np.diff(np.concatenate([[-1], ends]))) - np.arange(size)
    compared = np.ones(size, bool)
    compared[1:] = (text[:-1] != text[previous[1:] - 1]) | (text[:-1] == 0)
    words = np.ndarray(size + 8, "<u8", np.concatenate([text, np.zeros(16, np.uint8)]).tobytes(), strides=(1,))
    here = np.flatnonzero(compared & (left > 0))
    shared = np.zeros(size, np.int64)
    while len(here):
        difference = words[here + shared[here]] ^ words[previous[here] + np.minimum(shared[here], size - previous[here])]
        same = np.bitwise_count((difference & -difference) - np.uint64(1)) >> 3
        shared[here] = np.minimum(shared[here] + same, left[here])
        here = here[(same == 8) & (shared[here] < left[here])]
    starts = np.flatnonzero(compared)
    from_start = np.repeat(shared[starts] + starts, np.diff(np.concatenate([starts, [size]])))
    return previous, np.maximum(from_start - np.arange(size), 0)
