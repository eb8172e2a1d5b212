"""Packing documents into training sequences by hierarchical best fit.

1. Each task encodes its documents, cuts those longer than a sequence and
   best-fits the pieces of each slice, longest first.  Nearly full
   sequences are final.
2. The other sequences become items themselves.  They are dealt into
   groups and best-fitted again, round after round, until a round merges
   next to nothing.  Only their lengths travel, and no group is larger
   than ``GROUP`` items.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.arrays import text_slices
from cabmeter.llm.tables import stored
from cabmeter.llm.tokens import encoder

GROUP = 200_000
NEARLY_FULL = 0.995


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Put items, longest first, where the least room is left over; returns each item's bin and its offset there."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_: list[list[int]] = [[] for _ in range(size + 1)]  # bins by the room they have left
    rooms, count = 0, 0  # bit r is set while a bin with room r exists
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            own = open_[room].pop()
            if not open_[room]:
                rooms ^= 1 << room
        else:
            room, own, count = size, count, count + 1
        bins[i], offsets[i] = own, size - room
        if room > need:
            open_[room - need].append(own)
            rooms |= 1 << (room - need)
    return bins, offsets


def _pack_slices(tokenizer_json: Broadcast, size: int, end_id: int):
    def pack(batches):
        encode, bin_ = encoder(tokenizer_json), TaskContext.get().partitionId() << 36
        for batch in text_slices(batches, "text"):
            ids, counts = encode(batch.column("text"))
            ends = np.cumsum(counts + 1)
            every = np.full(int(ends[-1]), end_id, np.uint32)
            body = np.ones(len(every), bool)
            body[ends - 1] = False
            every[body] = ids
            counts = counts + 1
            pieces = -(-counts // size)
            doc = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = counts - (pieces - 1) * size  # only a document's first piece may be shorter
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * size)
            length = np.where(piece == 0, first[doc], size)
            bins, offset = best_fit(length, size)
            filled = np.bincount(bins, length).astype(np.int64)
            at = np.append((ends - counts)[doc] + start, len(every)) * 4
            for a in range(0, len(doc), 4_000):
                b = min(a + 4_000, len(doc))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(doc[a:b])), pa.array(piece[a:b].astype(np.int32)), pa.array(start[a:b]), pa.array(length[a:b]),
                    pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((at[a:b + 1] - at[a]).astype(np.int32)), pa.py_buffer(every[at[a] // 4:at[b] // 4])]),
                    pa.array(bins[a:b] + bin_), pa.array(offset[a:b]), pa.array(filled[bins[a:b]]),
                ], ["doc_id", "piece", "start", "length", "ids", "bin", "offset", "filled"])
            bin_ += len(filled)

    return pack


def _merge(size: int):
    def merge(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        length, bin_ = table["filled"].to_numpy(), table["bin"].to_numpy()
        order = np.argsort(bin_)
        length, bin_ = length[order], bin_[order]
        group, offset = best_fit(length, size)
        filled = np.bincount(group, length).astype(np.int64)
        named = np.zeros(len(filled), np.int64)
        named[group[::-1]] = bin_[::-1]  # a merged sequence is named after one of its parts
        return pa.table({"bin": bin_, "into": named[group], "at": offset, "filled": filled[group]})

    return merge


def _merged(open_bins: DataFrame, size: int) -> DataFrame:
    """Where each underfull sequence ends up: rows (bin, into, at)."""
    placed = None
    items, count = open_bins, open_bins.count()
    while count > 1:
        groups = -(-count // GROUP)
        dealt = items.withColumn("dealt", F.pmod(F.xxhash64("bin", F.lit(count)), F.lit(groups)))
        moved = stored(dealt.groupBy("dealt").applyInArrow(_merge(size), "bin long, into long, at long, filled long"), "packing")
        if placed is None:
            placed = moved.select("bin", "into", "at")
        else:
            step = moved.select(F.col("bin").alias("into"), F.col("into").alias("next"), F.col("at").alias("more"))
            placed = stored(placed.join(step, "into", "left").select("bin", F.coalesce("next", "into").alias("into"), (F.col("at") + F.coalesce("more", F.lit(0))).alias("at")), "packing")
        items = moved.where(F.col("filled") < NEARLY_FULL * size).select(F.col("into").alias("bin"), "filled").distinct()
        left = items.count()
        if groups == 1 or left > 0.99 * count:
            break
        count = left
    return placed if placed is not None else open_bins.select("bin", F.col("bin").alias("into"), F.lit(0).cast("long").alias("at"))


def pack_documents(docs: DataFrame, tokenizer_json: Broadcast, size: int = 1024, end_id: int = 2, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Pack all texts, each followed by ``end_id``, into sequences of at most ``size`` ids.

    One row per piece: ``doc_id, piece, start, length, ids`` (little-endian
    unsigned 32-bit integers), ``sequence_id`` and ``offset``.  Only documents
    longer than a sequence are cut.  A null or empty text is its end id alone;
    null and repeated ids pass through.  Other columns are not read.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    pieces = stored(rows.mapInArrow(
        _pack_slices(tokenizer_json, size, end_id),
        "doc_id long, piece int, start long, length long, ids binary, bin long, offset long, filled long",
    ), "pieces")
    full = F.col("filled") >= NEARLY_FULL * size
    merged = _merged(pieces.where(~full & (F.col("offset") == 0)).select("bin", "filled"), size)
    columns = ["doc_id", "piece", "start", "length", "ids"]
    done = pieces.where(full).select(*columns, F.col("bin").alias("sequence_id"), "offset")
    rest = pieces.where(~full).join(merged, "bin").select(*columns, F.col("into").alias("sequence_id"), (F.col("offset") + F.col("at")).alias("offset"))
    return done.unionByName(rest)
