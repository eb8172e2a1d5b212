"""Periodic runs in texts: stretches in which the same words come again and again.

A run has a smallest period q (words q apart are equal), is at least three
periods and ``LEAST`` words long, and no neighbouring word extends it.

Periods below 8 words are found by comparing each word with the one q
places on.  Longer ones come from string synchronising sets, one for each
scale t = 4, 8, 16 ...:

1. A position is chosen by the hashes of the t-word windows behind it: the
   least of t + 1 neighbouring hashes is the first or the last of them.  The
   choice depends on the text around it only, so a run chooses the same
   places in every period, and every t neighbouring positions hold one.
2. Two successive chosen positions followed by the same 3t or 4t words
   propose their distance as a period.  In a run of period q, no shorter
   distance can have a context of q words or more in common, so each run of
   a period from 2t to 4t is proposed at its scale.
3. Proposed periods are compared word by word over the whole text, which
   gives all runs of that period with their exact ends.

Texts of a slice are handled together, as flat arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.arrays import join_words, mixed, run_hashes, sliding, split_words, text_slices

LEAST = 24
PERIODS = 3
_FIRST_SCALE = 4

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _stretches(equal: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Start and end of each stretch of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).astype(np.int8)))
    for start, end in edges.reshape(-1, 2)[edges[1::2] - edges[::2] >= least].tolist():
        yield start, end


def _proposed(words: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> set[tuple[int, int]]:
    """Pairs (text, period) for all periods of 8 words or more that a run may have."""
    found = set()
    scale = _FIRST_SCALE
    windows = run_hashes(words, scale)
    while True:
        # Only texts long enough for three periods of this scale; windows over an edge hold the mark between texts.
        text = text[:len(windows)]
        long = sizes[text] >= 2 * PERIODS * scale
        windows, text = windows[long], text[long]
        if len(windows) <= 4 * scale:
            return found
        double = _joined(windows, windows, scale)
        low = sliding(windows, scale + 1)
        chosen = np.flatnonzero((windows[:len(low)] == low) | (windows[scale:] == low))
        for context, least, most in ((_joined(double, windows, 2 * scale), 2 * scale, 3 * scale), (_joined(double, double, 2 * scale), 3 * scale, 4 * scale)):
            at = chosen[chosen < len(context)]
            order = np.argsort(context[at], kind="stable")
            at, value = at[order], context[at][order]
            apart = np.diff(at)
            hit = np.flatnonzero((value[1:] == value[:-1]) & (apart >= least) & (apart < most))
            found.update(zip(text[at[hit]].tolist(), apart[hit].tolist(), strict=True))
        windows, scale = double, 2 * scale


def _joined(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Hashes of windows made of a left part of ``width`` words and a right part."""
    n = max(0, min(len(left), len(right) - width))
    return mixed(left[:n] * np.uint64(0x9E3779B97F4A7C15) + mixed(right[width:width + n]))


def text_runs(words: np.ndarray, counts: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
    """Runs (start, length, period) of each text that has any, by start, then period.

    ``words`` holds a hash for each word of all texts, ``counts`` the number of words of each.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    begin = np.cumsum(counts) - counts
    found: dict[int, dict[tuple[int, int], int]] = {}

    def note(owner: int, start: int, end: int, period: int) -> None:
        own = found.setdefault(owner, {})
        own[start, end] = min(period, own.get((start, end), period))  # a run also has the multiples of its period

    for period in range(1, 2 * _FIRST_SCALE):
        equal = (words[period:] == words[:-period]) & (text[period:] == text[:-period])
        for start, end in _stretches(equal, max(LEAST, PERIODS * period) - period):
            owner = int(text[start])
            note(owner, start - int(begin[owner]), end + period - int(begin[owner]), period)

    # A mark of its own behind each text keeps contexts from matching across texts.
    some = counts >= max(LEAST, 2 * PERIODS * _FIRST_SCALE)
    kept = some[text]
    marks = mixed(np.arange(len(counts), dtype=np.uint64) + np.uint64(1 << 40))
    sizes = counts[some]
    ends = np.cumsum(sizes)
    marked = np.insert(words[kept], ends, marks[some])
    owners = np.repeat(np.flatnonzero(some), sizes + 1)
    for owner, period in _proposed(marked, owners, counts):
        own = words[begin[owner]:begin[owner] + counts[owner]]
        for start, end in _stretches(own[period:] == own[:-period], max(LEAST, PERIODS * period) - period):
            note(owner, start, end + period, period)
    return {owner: sorted((start, end - start, period) for (start, end), period in own.items()) for owner, own in found.items()}


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """The run with the most periods; of equal ones the first, then that of the smallest period."""
    return min(runs, key=lambda run: (-Fraction(run[1], run[2]), run[0], run[2]))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", max_bytes=4 << 20):
        words = split_words(batch.column("text"))
        runs = text_runs(words.hashes(), words.counts)
        cover = np.zeros(len(words.values) + 1, np.int64)
        begin = words.ends - words.counts
        for owner, own in runs.items():
            for start, length, period in own:
                cover[begin[owner] + start + period] += 1
                cover[begin[owner] + start + length] -= 1
        as_rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs.get(i, [])] for i in range(len(batch))]
        best = [dict(zip(("start", "length", "period"), strongest(runs[i]), strict=True)) if i in runs else None for i in range(len(batch))]
        yield pa.RecordBatch.from_arrays([
            batch.column("row"), pa.array(words.counts), pa.array(as_rows, _RUNS), pa.array(best, _RUNS.value_type), join_words(words, np.cumsum(cover)[:-1] == 0),
        ], ["row", "n_words", "runs", "strongest", "collapsed_text"])


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per input row: ``row`` (a struct of all columns but the text, so
    names cannot clash), ``n_words``, ``runs`` (start, length, period; by start,
    then period), ``strongest`` (the run with the most periods, or null) and
    ``collapsed_text``.

    The collapsed text has the words left, joined by one blank, once all but
    the first period of every run is dropped.  Null and empty texts have no
    words and an empty collapsed text.  Texts are handled one by one, whatever
    their length, and repeated rows give the same result.
    """
    rest = [docs[f"`{c}`"] for c in docs.columns if c != text]
    slim = docs.select((F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))).alias("row"), docs[text].cast("string").alias("text"))
    run = "struct<start: long, length: long, period: long>"
    return slim.mapInArrow(_found, f"row {slim.schema['row'].dataType.simpleString()}, n_words long, runs array<{run}>, strongest {run}, collapsed_text string")
