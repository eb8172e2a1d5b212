"""Token files: all ids of a corpus in document order, with Elias-Fano document boundaries.

A file set is a Parquet table whose rows are segments of about a million
ids: the ids as unsigned 16- or 32-bit integers, end to end, and the
sorted offsets at which documents end, in Elias-Fano coding.  That takes
about ``2 + log2(ids per document)`` bits a document instead of 64, and
``EliasFano.select`` still finds any single offset without decoding the
rest.  Spark commits the files, so they can lie in any store it writes to.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.arrays import text_slices
from cabmeter.llm.tables import partitions
from cabmeter.llm.tokens import encoder

_SEGMENT = (
    "part int, first_id long, n_ids long, n_docs int, width int, ids binary, doc_ids binary, known_ids binary, "
    "low_bits int, low binary, high binary, samples binary"
)


class EliasFano(NamedTuple):
    """Ascending integers: low bits packed, high parts as gaps between ones, and the place of every 64th one."""

    n: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    EVERY = 64

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(values[-1] // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(ones[-1] + 1, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(), ones[::cls.EVERY].astype(np.uint32).tobytes())

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.int64)
        start, stop = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[start // 8:(stop + 7) // 8])[start % 8:][:stop - start]
        return bits.reshape(-1, self.low_bits) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def decode(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)))
        return ((ones - np.arange(self.n)) << self.low_bits) | self._low(0, self.n)

    def select(self, i: int) -> int:
        """The i-th value alone, from the nearest sampled place."""
        at = int(np.frombuffer(self.samples, np.uint32)[i // self.EVERY])
        left, byte, high = i % self.EVERY, at // 8, np.frombuffer(self.high, np.uint8)
        ones = high[byte] & (0xFF >> (at % 8))
        while (count := int(ones).bit_count()) <= left:
            left, byte = left - count, byte + 1
            ones = high[byte]
        one = byte * 8 + int(np.flatnonzero(np.unpackbits(np.array([ones], np.uint8)))[left])
        return ((one - i) << self.low_bits) | int(self._low(i, i + 1)[0])


def _segments(tokenizer_json: Broadcast, end_id: int):
    def write(batches):
        encode, part, first = encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, "text", 4 << 20):
            ids, counts = encode(batch.column("text"))
            ends = np.cumsum(counts + 1)
            out = np.full(int(ends[-1]), end_id, np.uint32)
            body = np.ones(len(out), bool)
            body[ends - 1] = False
            out[body] = ids
            width = 2 if out.max() < 1 << 16 else 4
            docs, bounds = batch.column("doc_id"), EliasFano.encode(ends)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "first_id": first, "n_ids": len(out), "n_docs": len(ends), "width": width,
                "ids": out.astype(f"<u{width}").tobytes(), "doc_ids": docs.fill_null(0).to_numpy().tobytes(),
                "known_ids": np.packbits(docs.is_valid().to_numpy(zero_copy_only=False)).tobytes(),
                "low_bits": bounds.low_bits, "low": bounds.low, "high": bounds.high, "samples": bounds.samples,
            }], schema=_ARROW)
            first += len(out)

    return write


_ARROW = pa.schema([
    (name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind]) for name, kind in (x.split() for x in _SEGMENT.split(", "))
])


def write_token_files(docs: DataFrame, path: str, tokenizer_json: Broadcast, end_id: int = 0, text: str = "text", id_column: str = "doc_id") -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending id order.

    A null text has no ids of its own.  Null ids come first; rows that share
    an id stand next to each other.  Other columns are not read.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    ordered = rows.repartitionByRange(partitions(docs), "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(_segments(tokenizer_json, end_id), _SEGMENT).write.parquet(path)


def _documents(before: dict[int, int]):
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                n = row["n_docs"]
                ends = EliasFano(n, row["low_bits"], row["low"], row["high"], row["samples"]).decode()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                known = np.unpackbits(np.frombuffer(row["known_ids"], np.uint8))[:n] == 0
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=known),
                    pa.array(starts + row["first_id"] + before[row["part"]]), pa.array(ends - starts),
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((np.append(starts, len(ids)) * 4).astype(np.int32)), pa.py_buffer(ids)]),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return read


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it in the corpus),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    files = spark.read.parquet(path)
    before, total = {}, 0
    for part, n in sorted(files.groupBy("part").agg(F.sum("n_ids")).toLocalIterator()):  # one number per written partition
        before[part], total = total, total + n
    return files.mapInArrow(_documents(before), "doc_id long, start long, n_tokens long, ids binary")


def document_at(spark: SparkSession, path: str, position: int) -> tuple[int | None, np.ndarray]:
    """The document id and the ids of the document at a position in the corpus, counted from 0.

    Only the segment that holds it is fetched, and only its own bounds are decoded.
    """
    files, left = spark.read.parquet(path), position

    def holding(counts: DataFrame) -> int:
        nonlocal left
        for key, n in sorted(counts.toLocalIterator()):
            if 0 <= left < n:
                return key
            left -= n
        raise IndexError(f"no document at position {position}")

    part = files.where(F.col("part") == holding(files.groupBy("part").agg(F.sum("n_docs"))))
    row = part.where(F.col("first_id") == holding(part.select("first_id", "n_docs"))).first()
    ends = EliasFano(row["n_docs"], row["low_bits"], row["low"], row["high"], row["samples"])
    start, end = ends.select(left - 1) if left else 0, ends.select(left)
    known = np.unpackbits(np.frombuffer(row["known_ids"], np.uint8))[left]
    ids = np.frombuffer(row["ids"], f"<u{row['width']}", end - start, start * row["width"]).astype("<u4")
    return int(np.frombuffer(row["doc_ids"], np.int64)[left]) if known else None, ids
