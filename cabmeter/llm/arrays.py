"""Whole Arrow text columns as flat numpy arrays.

Operators that run inside Spark tasks work on slices of a column at once:
words, their hashes and runs of words are flat arrays over all texts of
the slice, with one count per text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers that join two neighbouring runs of words into one.
_JOIN = [np.uint64(k) for k in (
    0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
    0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3,
)]


def _give_back() -> None:
    """Return freed memory to the system; Python workers outlive their tasks."""
    pa.default_memory_pool().release_unused()
    libc = ctypes.CDLL(None)
    if hasattr(libc, "malloc_trim"):
        libc.malloc_trim(0)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text at most; one longer text stays whole."""
    _give_back()
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    """Words of a slice of texts: all words in order, and how many each text has."""

    values: pa.Array
    counts: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word; each distinct word is hashed once."""
        coded = self.values.dictionary_encode()
        if not len(coded):
            return np.empty(0, np.uint64)
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]

    def left_in_text(self) -> np.ndarray:
        """For each word, how many words its text has from there on, itself included."""
        return np.repeat(self.ends, self.counts) - np.arange(len(self.values))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words between ASCII white space (tab to carriage return, and blank); ``lower`` folds A-Z only."""
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    some = pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0
    counts = np.where(some, pc.list_value_length(lists).to_numpy(zero_copy_only=False), 0).astype(np.int64)
    values = lists.flatten()
    if not some.all():  # a text without words splits into one empty word
        values = values.filter(pc.greater(pc.binary_length(values), 0))
    return Words(values, counts)


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one blank."""
    before = np.concatenate([[0], np.cumsum(keep)])
    offsets = before[np.concatenate([[0], words.ends])].astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), words.values.filter(pa.array(keep)))
    return pc.binary_join(lists, " ")


def cut_words(texts: pa.Array, words: Words, keep: np.ndarray) -> pa.Array:
    """Each text without the words that are not kept and the white space between them.

    All other characters stay, but for one blank behind each cut.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    in_word = (raw != 0x20) & ((raw < 0x09) | (raw > 0x0D))
    edge = np.zeros(len(raw) + 1, bool)
    edge[ends] = True
    starts = np.flatnonzero(in_word & (edge[:-1] | np.append(True, ~in_word[:-1])[:len(raw)]))
    stops = np.flatnonzero(in_word & (edge[1:] | np.append(~in_word[1:], True)[:len(raw)])) + 1
    owner = np.repeat(np.arange(len(texts)), words.counts)
    gone = np.flatnonzero(~keep)
    on = np.append(False, (gone[1:] == gone[:-1] + 1) & (owner[gone[1:]] == owner[gone[:-1]]))[:len(gone)]  # goes on with the cut before it
    first, last = gone[~on], gone[np.append(~on[1:], True)[:len(gone)]]
    stop = stops[last]
    stop = stop + ((raw[np.minimum(stop, len(raw) - 1)] == 0x20) & ~edge[stop])
    depth = np.zeros(len(raw) + 1, np.int64)
    np.add.at(depth, starts[first], 1)
    np.add.at(depth, stop, -1)
    left = np.cumsum(depth)[:-1] == 0
    before = np.concatenate([[0], np.cumsum(left)])[ends]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(before), pa.py_buffer(raw[left])).cast(pa.string())


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each position on; empty with fewer words.

    Runs are joined from runs of 1, 2, 4 ... words, so the work grows with
    the logarithm of ``size``.
    """
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    out, covered, block, width, step = None, 0, hashes, 1, 0
    while True:
        if size & width:
            if out is None:
                out = block
            else:
                n = min(len(out), len(block) - covered)
                out = out[:n] * _JOIN[7 - step] + block[covered:covered + n]
            covered += width
        if 2 * width > size:
            return mixed(out[:len(hashes) - size + 1])
        n = len(block) - width
        block = block[:n] * _JOIN[step] + block[width:width + n]
        width, step = 2 * width, step + 1


def sliding(values: np.ndarray, size: int, pick=np.minimum) -> np.ndarray:
    """The least (or, with ``np.maximum``, greatest) of ``size`` values from each position on."""
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + counts[i] - 1`` for all i in order."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


def packed(values: np.ndarray, owner: np.ndarray, n: int) -> list[bytes]:
    """Bytes of the values of each owner 0 .. n-1; ``owner`` ascends."""
    cuts = np.searchsorted(owner, np.arange(n + 1))
    return [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
