"""Cutting a corpus into shards that all have the same mixture of sources.

Rows are shuffled by a seeded hash within each source and ranked there.
Sorted by fractional rank (rank over the source's rows), the sources
interleave in proportion, so every cut of that order matches the mixture.
Both sorts are range-partitioned, which splits a source of any size over
all tasks; ranks come from row counts per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.tables import partitions, stored

_IN_PARTITION = (1 << 33) - 1  # the part of monotonically_increasing_id that counts rows


def numbered(frame: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add each row's place, from 0, in the order of the given columns."""
    own = frame.repartitionByRange(partitions(frame), *order).sortWithinPartitions(*order)
    own = stored(own.withColumn("_at", F.monotonically_increasing_id()), "sorted")
    own = own.withColumn("_part", F.shiftright("_at", 33))
    before, total = [], 0
    for part, n in sorted(own.groupBy("_part").count().toLocalIterator()):  # one number per partition
        before.append((part, total))
        total += n
    sizes = frame.sparkSession.createDataFrame(before, "_part long, _before long")
    return own.join(F.broadcast(sizes), "_part").withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(_IN_PARTITION)).drop("_part", "_before", "_at")


def interleave(rows: DataFrame, shards: int, source: str = "source", id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1; row counts at most one apart) and ``slot`` (gapless from 0 in each shard).

    The rows keep all columns they were given with, in a struct ``row``, so
    names cannot clash; hand over only the columns that the shards should
    hold.  A null source is a source of its own.  Equal rows are
    interchangeable.
    """
    slim = rows.select(
        F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"), rows[source].cast("string").alias("source"),
        F.xxhash64(F.lit(seed), rows[id_column]).alias("draw"),
    ).withColumn("tie", F.xxhash64("row"))
    ranked = numbered(slim, ["source", "draw", "tie"], "place")
    sources = ranked.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("n")).withColumnRenamed("source", "of")
    part = (F.col("place") - F.col("first") + 0.5) / F.col("n")
    mixed = ranked.join(sources, F.col("source").eqNullSafe(F.col("of"))).select("row", "source", "draw", "tie", part.alias("rank"))
    placed = numbered(mixed, ["rank", "source", "draw", "tie"], "place")
    total = placed.count()
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).select("row", "shard", (F.col("place") - first).alias("slot"))
