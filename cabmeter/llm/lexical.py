"""Ranked lexical search: the best documents of a corpus for each of a set of texts.

Documents are not indexed.  The terms of all items form an Aho-Corasick
automaton whose patterns carry a blank on both sides, so it finds whole
terms only, and one pass over each text counts them.  A second pass over
these counts maps the terms to the items that have them and keeps each
task's best documents.

What is broadcast is bounded: items are taken in blocks of at most
``BLOCK_ITEMS`` items and ``BLOCK_TERMS`` terms, and the texts are scanned
once for each block.

A term is a run of digits, letters and characters beyond ASCII, with A-Z
folded to lower case.  Its weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``
for N documents with terms, of which df hold it.  A document scores
``w ((10^9 tf) div (1000 tf + 8 m))`` for each of an item's terms, where m
grows from 10 with the document's length, by 90 for an average one.
"""

from __future__ import annotations

import math
import sys
import types
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.arrays import ragged, text_slices
from cabmeter.llm.decontaminate import text_words
from cabmeter.llm.tables import stored

BLOCK_ITEMS, BLOCK_TERMS = 2_000, 200_000
BEST = 10
PARTS = 64  # the tasks' best documents of an item are merged in so many parts first

# Every ASCII byte that is no digit or letter becomes a blank, and A-Z become a-z.
_PLAIN = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))

def _automaton(terms: Broadcast):
    """The automaton of a broadcast block of terms, built once per Python worker."""
    import ahocorasick

    kept = sys.modules.setdefault("_cabmeter_automata", types.ModuleType("_cabmeter_automata")).__dict__
    if kept.get("terms") != terms.value:
        found = ahocorasick.Automaton()
        for number, term in enumerate(terms.value):
            found.add_word(f" {term} ", number)
        found.make_automaton()
        kept.update(terms=terms.value, automaton=found)
    return kept["automaton"]


def _count(terms: Broadcast):
    """Rows of documents with the numbers of the terms they hold, and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(terms)
        for batch in text_slices(batches, "text"):
            totals, held, often = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                plain = (text or b"").translate(_PLAIN)
                totals.append(len(plain.split()))
                tally = Counter(map(itemgetter(1), automaton.iter(f" {plain.decode()} "))) if totals[-1] else {}
                held.append(np.fromiter(tally.keys(), np.int32, len(tally)).tobytes())
                often.append(np.fromiter(tally.values(), np.int32, len(tally)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(held, pa.binary()), pa.array(often, pa.binary())],
                ["doc_id", "n_terms", "terms", "counts"],
            )

    return count


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each term."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        held = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32)
        own = np.bincount(held, minlength=len(total))
        own[:len(total)] += total
        total = own
    terms = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], ["term", "n"])


def _first(item: np.ndarray, doc: np.ndarray, known: np.ndarray, score: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` rows of each item: highest scores, then lowest ids, then rows without an id."""
    order = np.lexsort((doc, ~known, -score, item))
    item = item[order]
    new = np.flatnonzero(np.append(True, item[1:] != item[:-1])[:len(item)])
    rank = np.arange(len(item)) - np.repeat(new, np.diff(np.append(new, len(item))))
    return order[rank < best]


def _score(model: Broadcast, n_docs: int, n_terms: int, best: int, rows: int = 1000):
    """Each task's ``best`` documents for each item."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, first, owner, n_items = model.value
        many = np.diff(first)
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)]
        least = np.ones(n_items, np.int64)  # a lower score cannot be among the best any more
        for whole in batches:
            for start in range(0, len(whole), rows):
                batch = whole.slice(start, rows)
                held = batch.column("terms").to_pylist()
                row = np.repeat(np.arange(len(batch)), [len(x) // 4 for x in held])
                term = np.frombuffer(b"".join(held), np.int32)
                tf = np.frombuffer(b"".join(batch.column("counts").to_pylist()), np.int32).astype(np.int64)
                length = np.array([10 + 90 * n * n_docs // n_terms for n in batch.column("n_terms").to_pylist()], np.int64)
                value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[row]))
                pair = np.repeat(row * n_items, many[term]) + owner[ragged(first[:-1][term], many[term])]
                # Sums of whole numbers below 2**53 are exact in doubles.
                total = np.bincount(pair, np.repeat(value, many[term]), len(batch) * n_items).astype(np.int64)
                hit = np.flatnonzero(total >= np.tile(least, len(batch)))
                ids = batch.column("doc_id")
                ids, known = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
                at = hit // n_items
                found = [np.append(a, b) for a, b in zip(found, (hit % n_items, ids[at], known[at], total[hit]), strict=True)]
                keep = _first(*found, best)
                found = [x[keep] for x in found]
                full = np.flatnonzero(np.bincount(found[0], minlength=n_items) == best)
                least[full] = found[3][np.searchsorted(found[0], full, side="right") - 1]
        item, doc, known, total = found
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(doc, mask=~known), pa.array(total)], ["item", "doc_id", "score"])

    return score


def _blocks(items: DataFrame) -> Iterator[tuple[list, dict[str, int], list[np.ndarray]]]:
    """Items in blocks: their ids, the block's terms with their numbers, and the terms of each item."""
    ids, terms, held = [], {}, []
    for row in items.toLocalIterator():
        if ids and (len(ids) == BLOCK_ITEMS or len(terms) + len(row.terms) > BLOCK_TERMS):
            yield ids, terms, held
            ids, terms, held = [], {}, []
        ids.append(row.item_id)
        held.append(np.array([terms.setdefault(term, len(terms)) for term in row.terms], np.int64))
    if ids:
        yield ids, terms, held


def _top(rows: DataFrame, keys: list[str], best: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.col("doc_id").isNull(), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(docs: DataFrame, items: DataFrame, text: str = "text", id_column: str = "doc_id", best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Only scores above 0 count, so an item whose terms no document holds has
    no row.  Equal scores rank by ascending id, a null id last.  Item rows
    that share an id are one item with the terms of all of them.  Repeated
    documents rank one by one.  Null and empty texts have no terms.
    """
    spark = docs.sparkSession
    slim = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    lowered = F.translate(items["text"].cast("string"), ascii_uppercase, ascii_lowercase)
    wanted = items.select("item_id", F.explode(text_words(lowered)).alias("term")).groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    kind = items.schema["item_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for ids, terms, held in _blocks(stored(wanted, "items")):
        patterns = spark.sparkContext.broadcast(list(terms))
        counted = stored(slim.mapInArrow(_count(patterns), "doc_id long, n_terms long, terms binary, counts binary"), "terms")
        n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
        often = counted.select("terms").mapInArrow(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        weight = np.zeros(len(terms), np.int64)
        for term, n in often.toLocalIterator():
            weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        term, owner = np.concatenate(held), np.repeat(np.arange(len(ids)), [len(x) for x in held])
        order = np.argsort(term, kind="stable")
        first = np.searchsorted(term[order], np.arange(len(terms) + 1))
        model = spark.sparkContext.broadcast((weight, first, owner[order], len(ids)))
        scored = counted.mapInArrow(_score(model, n_docs, n_terms, best), "item int, doc_id long, score long")
        parts = _top(scored.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))), ["item", "part"], best)
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {kind}")
        ranked = ranked.unionByName(_top(parts, ["item"], best).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return ranked
