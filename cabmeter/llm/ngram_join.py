"""Near-duplicate documents: a Jaccard similarity join on word n-grams.

A document's set holds its distinct n-grams of 5 words.  All n-grams are
ordered rare first; two sets that are similar enough share one among the
first few of each (the prefix).  An n-gram of one text only cannot match,
so after counting, a text is left with its shared n-grams alone, and most
texts drop out.

1. Tasks send hashed n-grams by hash range; texts with the same words are
   one text from here on.  Each range counts its n-grams and returns the
   shared ones.
2. Texts meet on shared prefix n-grams.  Length, positional and suffix
   filters drop pairs that cannot reach the threshold, and each remaining
   pair is verified exactly.
3. Of the texts that share a prefix n-gram, each is first compared with one
   of them, a few times over.  That links nearly all of a large group of near copies; only
   pairs that are still in different components are compared after that,
   so a group does not cost the square of its size and no link between
   components is lost.  A pair is verified once in each comparison; one found
   unlike can come up again in a later one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.arrays import mixed, run_hashes, split_words, text_slices
from cabmeter.llm.tables import components, partitions, stored

WORDS = 5
PERCENT = 75
SKETCH_BITS = 512
FIRST_TURNS = 3  # times that each text is compared with one other per n-gram before all that remains is compared


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted array of rows starts a new value."""
    out = np.zeros(len(columns[0]), bool)
    if len(out):
        out[0] = True
        for column in columns:
            out[1:] |= column[1:] != column[:-1]
    return out


def ngram_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A fingerprint of each text's words, the n-gram hashes of all texts, and the text of each; sorted, distinct.

    A text with fewer words has one n-gram of all of them.
    """
    split = split_words(texts, lower=True)
    hashes, left = split.hashes(), split.left_in_text()
    text = np.repeat(np.arange(len(texts)), split.counts)
    place = split.counts[text] - left
    term = mixed(hashes ^ mixed(place.astype(np.uint64) + np.uint64(1)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(term)])
    print_ = mixed(sums[split.ends] - sums[split.ends - split.counts] + split.counts.astype(np.uint64))
    runs = run_hashes(hashes, words)
    whole = left[:len(runs)] >= words
    short = np.flatnonzero((split.counts > 0) & (split.counts < words))
    value, owner = np.append(runs[whole], print_[short]), np.append(text[:len(runs)][whole], short)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = _changes(value, owner)
    return print_.view(np.int64), value[new], owner[new]


def _send(words: int, buckets: int, flush: int = 1_000_000):
    """Rows per hash range: n-grams with their texts, and the documents whose fingerprint falls there."""

    def batch_of(parts: list[tuple]) -> pa.RecordBatch:
        ids, known, versions, prints, sizes, values, owners = (np.concatenate(x) for x in zip(*parts, strict=True))
        parts.clear()  # only the joined arrays are needed from here on
        # Copies inside the batch send their n-grams once.
        order = np.argsort(prints, kind="stable")
        first = np.zeros(len(prints), bool)
        first[order[_changes(prints[order])]] = True
        values, owners = values[first[owners]], owners[first[owners]]
        range_ = (((values >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(range_, kind="stable")
        values, owners, range_ = values[order], owners[order], range_[order]
        cuts = np.searchsorted(range_, np.arange(buckets + 1))
        home = (prints.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
        by_home = np.argsort(home, kind="stable")
        homes = np.searchsorted(home[by_home], np.arange(buckets + 1))
        rows = []
        for b in range(buckets):
            own, docs = owners[cuts[b]:cuts[b + 1]], by_home[homes[b]:homes[b + 1]]
            new = np.flatnonzero(_changes(own))
            if len(own) or len(docs):
                rows.append({
                    "bucket": b, "values": values[cuts[b]:cuts[b + 1]].tobytes(),
                    "texts": prints[own[new]].tobytes(), "totals": sizes[own[new]].astype(np.int32).tobytes(),
                    "runs": np.diff(np.append(new, len(own))).astype(np.int32).tobytes(),
                    "doc_ids": ids[docs].tobytes(), "known": known[docs].tobytes(), "versions": versions[docs].tobytes(), "prints": prints[docs].tobytes(), "sizes": sizes[docs].astype(np.int32).tobytes(),
                })
        return pa.RecordBatch.from_pylist(rows, schema=_SENT)

    def send(batches):
        parts, held, docs = [], 0, 0
        for batch in text_slices(batches, "text", max_bytes=4 << 20):
            prints, values, owners = ngram_sets(batch.column("text"), words)
            ids = batch.column("doc_id")
            parts.append((
                ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), batch.column("version").to_numpy(), prints,
                np.bincount(owners, minlength=len(batch)), values, owners + docs,
            ))
            held, docs = held + len(values), docs + len(batch)
            if held >= flush:
                yield batch_of(parts)
                held, docs = 0, 0
        if parts:
            yield batch_of(parts)

    return send


_SENT = pa.schema([("bucket", pa.int32()), *((name, pa.binary()) for name in ("values", "texts", "totals", "runs", "doc_ids", "known", "versions", "prints", "sizes"))])


def _count(batches):
    """Rows of documents (doc_id, text, total), and of texts with their shared n-grams in this range and how many texts have each."""
    values, texts, totals = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int32)]
    for batch in batches:
        for row in batch.to_pylist():
            runs = np.frombuffer(row["runs"], np.int32)
            values.append(np.frombuffer(row["values"], np.uint64))
            texts.append(np.repeat(np.frombuffer(row["texts"], np.int64), runs))
            totals.append(np.repeat(np.frombuffer(row["totals"], np.int32), runs))
            n = len(row["prints"]) // 8
            if n:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.frombuffer(row["doc_ids"], np.int64), mask=~np.frombuffer(row["known"], bool)), pa.array(np.frombuffer(row["versions"], np.int64)),
                    pa.array(np.frombuffer(row["prints"], np.int64)), pa.array(np.frombuffer(row["sizes"], np.int32)), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()),
                ], ["doc_id", "version", "text", "total", "shared", "frequency"])
    value, text, total = np.concatenate(values), np.concatenate(texts), np.concatenate(totals)
    del values, texts, totals
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    some = np.zeros(len(value), bool)
    some[order[1:]] |= same
    some[order[:-1]] |= same
    value, text, total = value[some], text[some], total[some]
    order = np.lexsort((text, value))
    value, text, total = value[order], text[order], total[order]
    new = _changes(value, text)  # copies in other tasks sent the same text again
    value, text, total = value[new], text[new], total[new]
    first = np.flatnonzero(_changes(value))
    frequency = np.diff(np.append(first, len(value)))
    frequency = np.repeat(frequency, frequency)
    some = frequency > 1
    value, text, total, frequency = value[some], text[some], total[some], frequency[some].astype(np.int32)
    order = np.argsort(text, kind="stable")
    value, text, total, frequency = value[order], text[order], total[order], frequency[order]
    first = np.flatnonzero(_changes(text))
    cuts = np.append(first, len(text))
    for a in range(0, len(first), 10_000):
        own = range(a, min(a + 10_000, len(first)))
        at = first[a:a + 10_000]
        yield pa.RecordBatch.from_arrays([
            pa.nulls(len(own), pa.int64()), pa.nulls(len(own), pa.int64()), pa.array(text[at]), pa.array(total[at]),
            pa.array([value[cuts[i]:cuts[i + 1]].tobytes() for i in own], pa.binary()), pa.array([frequency[cuts[i]:cuts[i + 1]].tobytes() for i in own], pa.binary()),
        ], ["doc_id", "version", "text", "total", "shared", "frequency"])


def _parities(values: np.ndarray) -> np.ndarray:
    """One bit per bin of hashes: whether the bin holds an odd number of them.

    Where the bits of two sets differ, at least one hash is in one set only.
    """
    odd = np.bincount((values % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _prefixes(percent: int):
    def prefixes(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                value = np.concatenate([np.frombuffer(x["shared"], np.uint64) for x in row["parts"]])
                often = np.concatenate([np.frombuffer(x["frequency"], np.int32) for x in row["parts"]])
                total, least = row["total"], -(-row["total"] * percent // 100)
                alone = total - len(value)  # n-grams of this text only: the rarest
                prefix = total - least + 1 - alone
                if prefix > 0:
                    order = np.lexsort((value, often))
                    rows.append({
                        "text": row["text"], "total": total, "alone": alone, "prefix": value[order[:prefix]].view(np.int64),
                        "sketch": _parities(value), "shared": np.sort(value).tobytes(),
                    })
            yield pa.RecordBatch.from_pylist(rows, schema=_CANDIDATE)

    return prefixes


_CANDIDATE = pa.schema([("text", pa.int64()), ("total", pa.int32()), ("alone", pa.int32()), ("prefix", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())), ("shared", pa.binary())])


def _verify(percent: int):
    def verify(batches):
        for batch in batches:
            mine, other = batch.column("shared_a"), batch.column("shared_b")
            common = np.empty(len(batch), np.int64)
            for i in range(len(batch)):
                a, b = np.frombuffer(mine[i].as_buffer(), np.uint64), np.frombuffer(other[i].as_buffer(), np.uint64)
                a, b = (a, b) if len(a) < len(b) else (b, a)
                common[i] = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
            union = batch.column("totals").to_numpy() - common
            linked = pa.array(100 * common >= percent * union)
            yield pa.RecordBatch.from_arrays([batch.column("a").filter(linked), batch.column("b").filter(linked)], ["a", "b"])

    return verify


def _possible(a: str, b: str, percent: int) -> str:
    """SQL for the length, positional and suffix filters on rows ``a`` and ``b`` that share a prefix n-gram."""
    least = f"ceil({percent} * ({a}.total + {b}.total) / {100 + percent})"
    after = f"1 + least({a}.total - {a}.place - 1, {b}.total - {b}.place - 1) + least({a}.place, {b}.place)"
    apart = " + ".join(f"bit_count({a}.sketch[{i}] ^ {b}.sketch[{i}])" for i in range(SKETCH_BITS // 64))
    return (
        f"100 * least({a}.total, {b}.total) >= {percent} * greatest({a}.total, {b}.total)"
        f" and {after} >= {least} and {a}.alone + {b}.alone + {apart} <= {a}.total + {b}.total - 2 * {least}"
    )


def _links(pairs: DataFrame, texts: DataFrame, percent: int, name: str) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough; repeats among them are verified once."""
    side = texts.select("text", "total", "shared")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    first = pairs.join(side.select(F.col("text").alias("a"), F.col("total").alias("total_a"), F.col("shared").alias("shared_a")), "a")
    both = first.join(side.select(F.col("text").alias("b"), F.col("total").alias("total_b"), F.col("shared").alias("shared_b")), "b")
    rows = both.select("a", "b", "shared_a", "shared_b", (F.col("total_a") + F.col("total_b")).cast("long").alias("totals"))
    return stored(rows.mapInArrow(_verify(percent), "a long, b long"), name)


def _with_roots(rows: DataFrame, found: DataFrame | None) -> DataFrame:
    """Add the component of each row's text; a text without links is its own."""
    if found is None:
        return rows.withColumn("root", F.col("text"))
    return rows.join(found.withColumnRenamed("node", "text"), "text", "left").withColumn("root", F.coalesce("root", "text"))


def near_duplicates(docs: DataFrame, text: str = "text", id_column: str = "doc_id", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``version`` (a hash of its text),
    ``n_shingles``, ``component_id`` and ``kept``, true for one text of each component.

    Documents link when ``percent`` of the union of their n-gram sets is
    common; ``component_id`` is the smallest id reachable.  Texts without
    words link with nothing.  Null ids are never a ``component_id`` unless all
    ids of the component are null; repeated ids keep a row each.
    """
    buckets = partitions(docs)
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"), F.xxhash64(docs[text]).alias("version"))
    sent = rows.mapInArrow(_send(words, buckets), ", ".join(f"{f.name} {'int' if f.name == 'bucket' else 'binary'}" for f in _SENT))
    counted = stored(sent.repartitionById(buckets, "bucket").mapInArrow(_count, "doc_id long, version long, text long, total int, shared binary, frequency binary"), "ngrams")
    documents = counted.where("shared is null").select("doc_id", "version", "text", "total")
    grouped = counted.where("shared is not null").groupBy("text", "total").agg(F.collect_list(F.struct("shared", "frequency")).alias("parts"))
    texts = stored(grouped.mapInArrow(_prefixes(percent), "text long, total int, alone int, prefix array<long>, sketch array<long>, shared binary"), "ngrams")

    tokens = texts.select("text", "total", "alone", "sketch", F.posexplode("prefix").alias("at", "token")).withColumn("place", F.col("alone") + F.col("at")).drop("at")
    # N-grams with the same texts lead to the same pairs: one of them is enough.
    owners = tokens.groupBy("token").agg(F.sum(F.shiftright(F.xxhash64("text"), 24)).alias("who"), F.min("text").alias("low"), F.max("text").alias("high"), F.count("*").alias("n"))
    tokens = stored(tokens.join(owners.where("n > 1").groupBy("who", "low", "high", "n").agg(F.min("token").alias("token")).select("token"), "token"), "tokens")
    found = None
    for turn in range(FIRST_TURNS):
        mine = _with_roots(tokens, found)
        draw = F.xxhash64("text", F.pmod("token", F.lit(3)), F.lit(turn))
        one = mine.groupBy("token").agg(F.min_by(F.struct("text", "total", "alone", "sketch", "place", "root"), draw).alias("c"))
        near = mine.alias("t").join(one, "token").where("root <> c.root and " + _possible("t", "c", percent))
        links = _links(near.select(F.col("text").alias("a"), F.col("c.text").alias("b")), texts, percent, "links")
        if found is not None:
            if links.isEmpty():
                break
            links = links.unionByName(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
        found = components(links)

    # Prefix n-grams whose texts are still in several components: compare across these.
    placed = _with_roots(tokens, found)
    open_ = placed.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).where("low <> high and n > 2").select("token")
    placed = stored(placed.join(open_, "token"), "open")
    across = placed.alias("x").join(placed.alias("y"), (F.col("x.token") == F.col("y.token")) & (F.col("x.root") < F.col("y.root"))).where(_possible("x", "y", percent))
    more = _links(across.select(F.col("x.text").alias("a"), F.col("y.text").alias("b")), texts, percent, "links")
    if not more.isEmpty():
        found = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    placed = _with_roots(documents, found)
    placed = placed.withColumn("root", F.when(F.col("total") > 0, F.col("root")))
    first = F.min_by(F.struct("doc_id", "version"), F.struct(F.col("doc_id").isNull(), "doc_id", "version")).alias("first")
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"), first)
    alone = F.col("root").isNull()
    mine = F.struct("doc_id", "version").eqNullSafe(F.col("first"))
    return placed.join(least, "root", "left").select(
        "doc_id", "version", F.col("total").cast("long").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("least")).alias("component_id"), (alone | mine).alias("kept"),
    )
