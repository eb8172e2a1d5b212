"""Removing passages that repeat across or within documents.

A window is a run of 20 words.  Every word covered by a window whose words
also start earlier (in a document with a smaller id, or earlier in the
same one) goes; the first occurrence stays.

1. Each window is represented by its anchor, the smallest hash among its
   runs of 8 words.  Equal windows have equal anchors, so an anchor occurs
   at least as often as each of its windows.  Partitions count anchors in
   count-min sketches, which are merged; the sketch has a fixed size.
2. Windows whose anchor is estimated to occur once are unique and done.
   The rest are grouped exactly by hash, each task sending only its own
   first occurrence of a window, and all but the first overall are marked.
3. Marks meet their documents by id, and covered words are cut.

A sketch too small for a corpus lets more windows through to the exact
step; it never hides a repeated one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.arrays import cut_words, join_words, packed, run_hashes, sliding, split_words, text_slices
from cabmeter.llm.tables import partitions

ANCHOR_WORDS = 8
SKETCH_ROWS = 2
SKETCH_BITS = 27  # cells of a row, as a power of two: 16 MB a row once merged
BLOCK_BITS = 20
_NO_ID = -(1 << 63)


def _anchors(hashes: np.ndarray, left: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of short runs, the anchor of each window (all ones where no window starts), and the runs that are anchors."""
    short = run_hashes(hashes, ANCHOR_WORDS)
    span = window - ANCHOR_WORDS + 1
    if len(hashes) < window:
        return short, np.empty(0, np.uint64), np.zeros(len(short), bool)
    anchor = sliding(short, span)
    starts = left[:len(anchor)] >= window
    reach = np.concatenate([np.zeros(span - 1, np.uint64), np.where(starts, anchor, np.uint64(0)), np.zeros(span - 1, np.uint64)])
    chosen = sliding(reach, span, np.maximum) == short
    return short, np.where(starts, anchor, ~np.uint64(0)), chosen


def _cells(values: np.ndarray, row: int) -> np.ndarray:
    """The cell of each value in a row of the sketch: other bits of the hash for each row."""
    return (values << np.uint64(row * SKETCH_BITS)) >> np.uint64(64 - SKETCH_BITS)


def _count_anchors(window: int):
    def partial(values: list[np.ndarray]) -> pa.RecordBatch:
        blocks, cells = [], []
        every = np.concatenate(values)
        for row in range(SKETCH_ROWS):
            own = np.sort(_cells(every, row))
            new = np.concatenate([[True], own[1:] != own[:-1]])
            again = np.diff(np.concatenate([np.flatnonzero(new), [len(own)]])) > 1
            own = own[new]
            coded = (((own & np.uint64((1 << BLOCK_BITS) - 1)) << np.uint64(1)) | again).astype(np.uint32)
            block = (own >> np.uint64(BLOCK_BITS)).astype(np.int64)
            per_row = 1 << (SKETCH_BITS - BLOCK_BITS)
            blocks += range(row * per_row, (row + 1) * per_row)
            cells += packed(coded, block, per_row)
        return pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.int32()), "cells": pa.array(cells, pa.binary())})

    def count(batches):
        kept, size = [], 0
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"))
            short, _, chosen = _anchors(words.hashes(), words.left_in_text(), window)
            kept.append(short[chosen])
            size += len(kept[-1])
            if size >= 4_000_000:
                yield partial(kept)
                kept, size = [], 0
        if size:
            yield partial(kept)

    return count


def _merge_blocks(batches):
    """Add the partial counts of each block; cells that reach two are set in its bitmap."""
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells"), strict=True):
            coded = np.frombuffer(cells.as_buffer(), np.uint32)
            own = merged.setdefault(block, np.zeros(1 << BLOCK_BITS, np.uint8))
            at = coded >> 1
            own[at] = np.minimum(2, own[at] + 1 + (coded & 1))
    for block, own in merged.items():
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "repeated": pa.array([np.packbits(own >= 2).tobytes()], pa.binary())})


def repeated_anchor_sketch(docs: DataFrame, window: int) -> np.ndarray:
    """Bitmap over all sketch cells: set where the merged count is two or more.

    Its size is fixed (SKETCH_ROWS * 2**SKETCH_BITS bits), whatever the input.
    """
    partial = docs.select("text").mapInArrow(_count_anchors(window), "block int, cells binary")
    merged = partial.repartition(partitions(docs), "block").mapInArrow(_merge_blocks, "block int, repeated binary")
    size = (1 << BLOCK_BITS) // 8
    bitmap = np.zeros(SKETCH_ROWS * (1 << SKETCH_BITS) // 8, np.uint8)
    for row in merged.toLocalIterator():
        bitmap[row.block * size:(row.block + 1) * size] = np.frombuffer(row.repeated, np.uint8)
    return bitmap


def _candidates(window: int, buckets: int, sketch):
    """Windows estimated to repeat, by hash bucket: each slice's first occurrences; later ones are marked already."""

    def estimated(anchor: np.ndarray) -> np.ndarray:
        bitmap, out = sketch.value, np.ones(len(anchor), bool)
        for row in range(SKETCH_ROWS):
            cell = _cells(anchor, row) + np.uint64(row << SKETCH_BITS)
            out &= (bitmap[cell >> np.uint64(3)] >> (np.uint8(7) - (cell & np.uint64(7)).astype(np.uint8))) & 1 == 1
        return out

    def send(batches):
        for part in text_slices(batches, "text", 16 << 20):
            words = split_words(part.column("text"))
            hashes, left = words.hashes(), words.left_in_text()
            _, anchor, _ = _anchors(hashes, left, window)
            at = np.flatnonzero((left[:len(anchor)] >= window) & estimated(anchor)) if len(anchor) else np.empty(0, np.int64)
            if not len(at):
                continue
            value = run_hashes(hashes, window)[at]
            text = np.repeat(np.arange(len(words.counts)), words.counts)[at]
            start = at - (words.ends - words.counts)[text]
            key, version = (part.column(c).to_numpy() for c in ("key", "version"))
            order = np.lexsort((start, version[text], key[text], value))
            value, text, start = value[order], text[order], start[order]
            fresh = np.concatenate([[True], value[1:] != value[:-1]])
            fresh |= _tied(value, key[text], start, fresh)
            for known in (False, True):
                pick = fresh != known
                v, t, s = value[pick], text[pick], start[pick]
                bucket = (((v >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int32) if not known else (t % buckets).astype(np.int32)
                order = np.lexsort((s, t, bucket))
                v, t, s, bucket = v[order], t[order], s[order], bucket[order]
                change = np.concatenate([[True], (t[1:] != t[:-1]) | (bucket[1:] != bucket[:-1])]) if len(t) else np.zeros(0, bool)
                runs = np.flatnonzero(change)
                sizes = np.diff(np.concatenate([runs, [len(t)]])).astype(np.uint32)
                some = np.unique(bucket)
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(some, pa.int32()),
                    "known": pa.array(np.full(len(some), known)),
                    "hashes": pa.array([x for x in packed(v, bucket, buckets) if x], pa.binary()),
                    "starts": pa.array([x for x in packed(s.astype(np.uint32), bucket, buckets) if x], pa.binary()),
                    "keys": pa.array([x for x in packed(key[t[runs]], bucket[runs], buckets) if x], pa.binary()),
                    "versions": pa.array([x for x in packed(version[t[runs]], bucket[runs], buckets) if x], pa.binary()),
                    "sizes": pa.array([x for x in packed(sizes, bucket[runs], buckets) if x], pa.binary()),
                })

    return send


def _tied(value: np.ndarray, key: np.ndarray, start: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where a window has the same id and start as the first of its group: no earlier one exists."""
    group = np.flatnonzero(first)[np.cumsum(first) - 1]
    return (key == key[group]) & (start == start[group])


def _mark_later(buckets: int):
    """Of each window's occurrences, mark all but the earliest."""
    return lambda batches: _later(batches, buckets)


def _later(batches, buckets: int):
    columns: dict[str, list[np.ndarray]] = {c: [] for c in ("hashes", "starts", "keys", "versions", "marked")}
    for batch in batches:
        for row in batch.to_pylist():
            sizes = np.frombuffer(row["sizes"], np.uint32)
            columns["hashes"].append(np.frombuffer(row["hashes"], np.uint64))
            columns["starts"].append(np.frombuffer(row["starts"], np.uint32))
            for name in ("keys", "versions"):
                columns[name].append(np.repeat(np.frombuffer(row[name], np.int64), sizes))
            columns["marked"].append(np.full(len(columns["hashes"][-1]), row["known"]))
    if not columns["hashes"]:
        return
    value, start, key, version, marked = (np.concatenate(x) for x in columns.values())
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    shared = np.zeros(len(value), bool)
    shared[order[1:]] |= same
    shared[order[:-1]] |= same
    at = np.flatnonzero(shared & ~marked)
    at = at[np.lexsort((start[at], key[at], value[at]))]
    first = np.concatenate([[True], value[at][1:] != value[at][:-1]]) if len(at) else np.zeros(0, bool)
    if len(at):
        marked[at[~(first | _tied(value[at], key[at], start[at], first))]] = True
    yield from _by_document(key[marked], version[marked], start[marked], buckets)


def _by_document(key: np.ndarray, version: np.ndarray, start: np.ndarray, buckets: int):
    """Marks as one row per bucket of documents."""
    bucket = ((key ^ version).view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    columns = [packed(x[order], bucket[order], buckets) for x in (key, version, start)]
    some = [b for b in range(buckets) if columns[0][b]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), *(pa.array([column[b] for b in some], pa.binary()) for column in columns)], ["bucket", "keys", "versions", "starts"]
    )


def _gather(batches):
    """All marks of a bucket's documents, one row per document."""
    found = [(row["keys"], row["versions"], row["starts"]) for batch in batches for row in batch.to_pylist()]
    if not found:
        return
    key, version, start = (np.concatenate([np.frombuffer(x, kind) for x in column]) for column, kind in zip(zip(*found, strict=True), (np.int64, np.int64, np.uint32), strict=True))
    order = np.lexsort((version, key))
    key, version, start = key[order], version[order], start[order]
    runs = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (version[1:] != version[:-1])]))
    cuts = np.append(runs, len(key))
    for a in range(0, len(runs), 10_000):
        own = runs[a:a + 10_000]
        yield pa.RecordBatch.from_pydict({
            "key": pa.array(key[own]), "version": pa.array(version[own]),
            "marks": pa.array([start[cuts[i]:cuts[i + 1]].tobytes() for i in range(a, a + len(own))], pa.binary()),
        })


def _cut(window: int, layout: bool):
    def cut(batches):
        for part in text_slices(batches, "text"):
            words = split_words(part.column("text"))
            begin = words.ends - words.counts
            cover = np.zeros(len(words.values) + 1, np.int64)
            for i, marks in enumerate(part.column("marks").to_pylist()):
                if marks:
                    at = np.frombuffer(marks, np.uint32).astype(np.int64) + begin[i]
                    np.add.at(cover, at, 1)
                    np.add.at(cover, at + window, -1)
            keep = np.cumsum(cover)[:-1] == 0
            total = np.concatenate([[0], np.cumsum(~keep)])
            yield pa.RecordBatch.from_arrays([
                part.column("rest"), part.column("text"), pa.array(words.counts),
                pa.array(total[words.ends] - total[begin]), cut_words(part.column("text"), words, keep) if layout else join_words(words, keep),
            ], ["rest", "text", "n_words", "n_removed", "kept_text"])

    return cut


def cut_repeated_passages(docs: DataFrame, text: str = "text", id_column: str = "doc_id", window: int = 20, layout: bool = False) -> DataFrame:
    """One row per input row: ``rest`` (a struct of all columns but the text),
    ``text``, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined
    by one blank, or with ``layout`` the text as it was around the cuts.

    Null and empty texts have no words.  Rows that share an id count as one
    document: of equal windows at the same place in them none is earlier.  A
    null id counts as the smallest.  Extra columns pass through in ``rest``,
    whatever their names.
    """
    rest = [docs[f"`{c}`"] for c in docs.columns if c != text]
    keyed = docs.select(
        F.struct(*rest).alias("rest"), docs[text].cast("string").alias("text"),
        F.coalesce(docs[id_column].cast("long"), F.lit(_NO_ID)).alias("key"), F.xxhash64(docs[text]).alias("version"),
    )
    spark, buckets = docs.sparkSession, partitions(docs)
    sketch = spark.sparkContext.broadcast(repeated_anchor_sketch(keyed, window))
    sent = keyed.select("key", "version", "text").mapInArrow(
        _candidates(window, buckets, sketch),
        "bucket int, known boolean, hashes binary, starts binary, keys binary, versions binary, sizes binary",
    )
    later = sent.repartitionById(buckets, "bucket").mapInArrow(_mark_later(buckets), "bucket int, keys binary, versions binary, starts binary")
    marks = later.repartitionById(buckets, "bucket").mapInArrow(_gather, "key long, version long, marks binary")
    joined = keyed.join(marks, ["key", "version"], "left").select("rest", "text", "marks")
    kind = joined.schema["rest"].dataType.simpleString()
    return joined.mapInArrow(_cut(window, layout), f"rest {kind}, text string, n_words long, n_removed long, kept_text string")
