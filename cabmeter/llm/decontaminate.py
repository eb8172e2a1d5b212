"""Benchmark text inside training documents, with DataFrame functions only.

A window is 13 consecutive words of a benchmark item, or all of a shorter
item.  A document can hold a window only if it has every word of it, the
rarest included, so only rarest words are joined: they are the necessary
prefix when the threshold is full containment.  The position of that word
fixes where the window must start and end; windows that reach over an edge
drop out, and the rest are compared word by word.

The windows are broadcast in blocks of a measured size, so the documents are
never shuffled; a benchmark of more than one block costs a scan for each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.tables import stored

WINDOW = 13
BROADCAST_BYTES = 64 << 20
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, as written; none for null."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), _BETWEEN), "")


def _joined(words: Column) -> Column:
    return F.translate(F.array_join(words, " "), _UPPER, _LOWER)


def _blocks(frame: DataFrame) -> int:
    """In how many blocks a stored table can be broadcast, by the size of its rows."""
    size = frame.select(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return max(1, -(-size // BROADCAST_BYTES))


def _small(frame: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it is a single block."""
    return F.broadcast(frame) if _blocks(frame) == 1 else frame


def item_windows(items: DataFrame, words: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows of benchmark items (item_id, text) with their rarest word by the frequencies in ``words`` (all words of the corpus)."""
    own = items.select(F.col("item_id").cast("string").alias("item_id"), text_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    at = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))).alias("i")
    cut = own.select("item_id", "w", at).select("item_id", F.slice("w", F.col("i"), F.lit(window)).alias("w")).distinct()
    cut = stored(cut.withColumn("found", _joined(F.col("w"))).withColumn("window", F.xxhash64("found", "item_id")), "windows")
    each = cut.select("window", F.posexplode("w").alias("place", "word")).withColumn("word", F.lower("word"))
    counts = words.join(_small(stored(each.select("word").distinct(), "words")), "word").groupBy("word").count()
    rarest = each.join(counts, "word", "left").groupBy("window").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "word", "place")).alias("r"))
    return cut.join(rarest, "window").select("item_id", "found", F.size("w").alias("n"), F.col("r.word").alias("word"), F.col("r.place").alias("place"))


def contamination(docs: DataFrame, items: DataFrame, text: str = "text", id_column: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id, version`` (a hash of its text), ``n_words``,
    ``n_hit`` (words inside any window), ``items`` (ids as sorted strings) and
    ``contaminated``: a twentieth of the words or more are hit.

    Only A-Z are folded to lower case.  Null and empty texts have no words and
    are clean.  Repeated rows keep a row each; items without words match
    nothing, and those without an id count words but are not listed.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), F.xxhash64(docs[text]).alias("version"), text_words(docs[text]).alias("w"))
    words = rows.select(F.explode("w").alias("word")).select(F.lower("word").alias("word"))
    wanted = stored(item_windows(items, words, window), "windows")
    each = rows.select("doc_id", "version", "w", F.posexplode("w").alias("at", "own")).withColumn("own", F.lower("own"))
    start = F.col("at") - F.col("place")
    inside = (start >= 0) & (start + F.col("n") <= F.size("w"))
    same = F.when(inside, _joined(F.slice("w", F.greatest(start, F.lit(0)) + 1, F.col("n"))) == F.col("found")).otherwise(False)
    blocks, hits = _blocks(wanted), None
    for block in range(blocks):
        windows = F.broadcast(wanted.where(F.pmod(F.xxhash64("item_id", "found"), F.lit(blocks)) == block))
        hit = each.join(windows, (F.col("own") == F.col("word")) & same).select("doc_id", "version", "item_id", start.alias("a"), (start + F.col("n")).alias("b"))
        hits = hit if hits is None else hits.unionByName(hit)
    found = hits.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("a", "b"))).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(x["b"] - F.greatest(s["end"], x["a"]), F.lit(0))).alias("n"), F.greatest(s["end"], x["b"]).alias("end")),
    )["n"]
    found = found.select(F.col("doc_id").alias("id"), F.col("version").alias("v"), covered.cast("long").alias("n_hit"), "items")
    sized = rows.select("doc_id", "version", F.size("w").cast("long").alias("n_words"))
    joined = sized.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("v")), "left")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return joined.select(
        "doc_id", "version", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )
