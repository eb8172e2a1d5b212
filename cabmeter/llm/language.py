"""Language identification with interpolated Kneser-Ney character models.

A model counts runs of up to four letters, told apart by their code points,
so it grows with the different runs of the corpus.  Tasks count runs over
distinct words and Spark sums the counts.  For each length of run, the
models of all languages share one sorted array of keys; a key has an entry
for each language that has the run.  A text gets the language with the
lowest cross-entropy per character, and is rejected where even that is far
above what the language's own text has.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cabmeter.llm.arrays import ragged, split_words, text_slices

BITS = np.uint64(21)  # per letter; 0 is the edge of a word, so three letters fit into 63 bits
LONGEST = 4  # letters of a run
DISCOUNT = 0.75
UNKNOWN = "und"
SLICE_BYTES = 4 << 20  # text scored at once; a task's memory grows with it


def _letters() -> np.ndarray:
    """Each code point that is a letter; 0 for all others."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.char.isalpha(points.view("U1")), points, 0).astype(np.uint32)


def _last(context: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` letters of each context."""
    return context & np.uint64((1 << n * int(BITS)) - 1)


class Runs(NamedTuple):
    """Distinct runs of four letters, as three letters and the one behind them, and where words have them."""

    context: np.ndarray
    letter: np.ndarray
    run: np.ndarray  # the run at each place
    word: np.ndarray  # the word at each place


def _runs(words: pa.Array, letters: np.ndarray) -> Runs:
    """All runs that end inside or just behind the letters of a word."""
    lowered = pc.utf8_lower(words)
    points = np.frombuffer("".join(x + "\0" for x in lowered.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
    char = letters[points]
    context, open_ = np.zeros(len(char), np.uint64), np.ones(len(char), bool)
    for back in range(1, LONGEST):
        earlier = np.concatenate([np.zeros(min(back, len(char)), np.uint32), char[:-back]])
        open_ &= earlier > 0  # nothing before the edge of a word counts
        context |= np.where(open_, earlier, 0).astype(np.uint64) << (np.uint64(back - 1) * BITS)
    some = (char > 0) | (context > 0)
    word = np.repeat(np.arange(len(words), dtype=np.int32), pc.utf8_length(lowered).to_numpy() + 1)[some]
    at, contexts = pd.factorize(context[some])
    run, distinct = pd.factorize(at.astype(np.uint64) << BITS | char[some])
    return Runs(contexts[(distinct >> BITS).astype(np.int64)], _last(distinct, 1), run, word)


def _count_runs(batches):
    letters = _letters()
    for part in text_slices(batches, "text", SLICE_BYTES):
        words = split_words(part.column("text"))
        coded = words.values.dictionary_encode()
        runs = _runs(coded.dictionary, letters)
        langs = part.column("lang").dictionary_encode()
        of_word = np.repeat(langs.indices.to_numpy(), words.counts)
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            weight = np.bincount(coded.indices.to_numpy()[of_word == i], minlength=len(coded.dictionary))
            counts = np.bincount(runs.run, weight[runs.word], minlength=len(runs.context)).astype(np.int64)
            own = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(own), pa.string()), "context": runs.context[own].astype(np.int64),
                "letter": runs.letter[own].astype(np.int64), "n": counts[own],
            })


def _as_bytes(batches):
    """Counts as one row per batch and language."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            own = langs.indices.to_numpy() == i
            yield pa.RecordBatch.from_pydict({"lang": [lang]} | {c: [batch.column(c).to_numpy()[own].tobytes()] for c in ("context", "letter", "n")})


class LanguageModels(NamedTuple):
    """Logarithms for runs of one to four letters: a table of each kind per length.

    A table is a tuple: ascending keys, where the entries of each begin, and
    the language and value of each entry.
    """

    languages: list[str]
    unseen: float  # log-probability of a letter before anything is known
    backoff: list[tuple]  # log-weight of the shorter run behind some letters, by these letters
    seen: list[tuple]  # log-probability of the last letter of a run, by the place of the letters before it in ``backoff``, and the letter
    usual: np.ndarray  # mean cross-entropy of a language's own text
    spread: np.ndarray  # its standard deviation per character

    def log_probabilities(self, context: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Of the letter behind each context; a column per language."""
        out = np.full((len(letter), len(self.languages)), self.unseen)
        for before, (backoff, seen) in enumerate(zip(self.backoff, self.seen, strict=True)):
            at, row, language, value = _entries(backoff, _last(context, before))
            out[row, language] += value
            _, row, language, value = _entries(seen, at.astype(np.uint64) << BITS | letter)
            out[row, language] = value
        return out


def _table(keys: np.ndarray, language: np.ndarray, value: np.ndarray) -> tuple:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.append(first, len(keys)), language[order], value[order].astype(np.float32)


def _entries(table: tuple, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The place of each key, past the end if it has none; then the row, language and value of all entries of the keys."""
    known, starts, language, value = table
    at = np.searchsorted(known, keys)
    hit = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == keys)
    place = np.full(len(keys), len(known))
    place[hit] = at[hit]
    first = starts[at[hit]]
    counts = starts[at[hit] + 1] - first
    entry = ragged(first, counts)
    return place, np.repeat(hit, counts), language[entry], value[entry]


def _interpolate(context: np.ndarray, letter: np.ndarray, counts: np.ndarray, unseen: float) -> list[tuple]:
    """Kneser-Ney for one language, from runs in order of their contexts.

    For runs of one to four letters: distinct contexts and the log-weights
    behind them, then context, letter and log-probability of each run.
    """
    lengths = [(context, letter, counts)]
    for before in range(LONGEST - 2, -1, -1):  # shorter runs count the distinct letters before them, not their occurrences
        context, letter, _ = lengths[-1]
        runs, counts = np.unique(_last(context, before) << BITS | letter, return_counts=True)
        lengths.append((runs >> BITS, _last(runs, 1), counts))
    out, shorter, below = [], None, np.exp(unseen)
    for before, (context, letter, counts) in enumerate(reversed(lengths)):
        first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        kinds = np.diff(np.append(first, len(context)))
        total = np.add.reduceat(counts, first)
        weight = DISCOUNT * kinds / total
        if before:
            below = below[np.searchsorted(shorter, _last(context, before - 1) << BITS | letter)]
        below = np.maximum(counts - DISCOUNT, 0) / np.repeat(total, kinds) + np.repeat(weight, kinds) * below
        if before < LONGEST - 1:
            shorter = context << BITS | letter
        out.append((context[first], np.log(weight), context, letter, np.log(below)))
    return out


def train(labelled: DataFrame) -> LanguageModels:
    """Learn a model per language from all rows of ``labelled`` (text, lang); null languages are left out.

    Only summed counts reach the driver, one for each language and distinct run.
    """
    known = labelled.where("lang is not null and text is not null").select("text", "lang")
    counted = known.mapInArrow(_count_runs, "lang string, context long, letter long, n long")
    summed = counted.groupBy("lang", "context", "letter").agg(F.sum("n").alias("n"))
    found: dict[str, list[tuple]] = {}
    for row in summed.mapInArrow(_as_bytes, "lang string, context binary, letter binary, n binary").toLocalIterator():
        found.setdefault(row.lang, []).append((np.frombuffer(row.context, np.uint64), np.frombuffer(row.letter, np.uint64), np.frombuffer(row.n, np.int64)))
    languages = sorted(found)
    own = [[np.concatenate(x) for x in zip(*found.pop(lang), strict=True)] for lang in languages]
    alphabet = np.unique(np.concatenate([np.unique(letter) for _, letter, _ in own])) if own else np.empty(0)
    unseen = -np.log(len(alphabet) + 1)  # all letters of the corpus, the edge of a word, and one for any other
    usual, spread, models = np.zeros(len(own)), np.zeros(len(own)), []
    for i, (context, letter, counts) in enumerate(own):
        order = np.argsort(context)
        models.append(_interpolate(context[order], letter[order], counts[order], unseen))
        logs = models[-1][-1][-1]
        usual[i] = -np.average(logs, weights=counts[order])
        spread[i] = np.sqrt(np.average((logs + usual[i]) ** 2, weights=counts[order]))
    backoff, seen = [], []
    for same in zip(*models, strict=True):  # runs of one length in all languages
        contexts, weights, context, letter, logs = (np.concatenate(x) for x in zip(*same, strict=True))
        backoff.append(_table(contexts, np.repeat(np.arange(len(own)), [len(x[0]) for x in same]), weights))
        place = np.searchsorted(backoff[-1][0], context).astype(np.uint64)
        seen.append(_table(place << BITS | letter, np.repeat(np.arange(len(own)), [len(x[2]) for x in same]), logs))
    return LanguageModels(languages, unseen, backoff, seen, usual, spread)


def _identify(models: Broadcast, text_field: str | None):
    def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
        """The batch with a text column; a text that is part of the row is sent only once."""
        if text_field is None:
            return batch
        row = batch.column("row")
        return pa.RecordBatch.from_arrays([row, row.field(text_field)], ["row", "text"])

    def identify(batches):
        model, letters = LanguageModels(*models.value), _letters()
        names = np.array([*model.languages, UNKNOWN], object)
        for part in text_slices(map(with_text, batches), "text", SLICE_BYTES):
            words = split_words(part.column("text"))
            coded, n = words.values.dictionary_encode(), len(part)
            runs = _runs(coded.dictionary, letters)
            text, at = np.repeat(np.arange(n), words.counts), coded.indices.to_numpy()
            chars = np.bincount(text, np.bincount(runs.word, minlength=len(coded.dictionary))[at], minlength=n) if len(at) else np.zeros(n)
            loss = np.full((n, len(model.languages)), np.inf)
            if model.languages and len(runs.run):
                logs = model.log_probabilities(runs.context, runs.letter)
                for i in range(len(model.languages)):
                    word = np.bincount(runs.word, -logs[runs.run, i], minlength=len(coded.dictionary))
                    loss[:, i] = np.bincount(text, word[at], minlength=n) / np.maximum(chars, 1)
            known = (chars > 0) & bool(model.languages)
            best, score, rejected = np.full(n, len(model.languages)), np.zeros(n), np.ones(n, bool)
            if model.languages:
                best = np.where(known, loss.argmin(1), best)
                gap = loss - loss.min(1, keepdims=True, where=known[:, None], initial=np.inf)
                score[known] = 1 / np.exp(-gap[known] * np.minimum(chars[known], 50)[:, None]).sum(1)
                own = np.minimum(best, len(model.languages) - 1)
                rejected = ~known | (loss.min(1) > model.usual[own] + 1 + 6 * model.spread[own] / np.sqrt(np.maximum(chars, 1)))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)], ["row", "lang_pred", "score", "rejected"])

    return identify


def identify(docs: DataFrame, models: LanguageModels, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add to each row (as struct ``row``; all its columns, or those of ``keep``) ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the share of the best language among all, 0 to 1.  Texts that
    are null or have no letter, and all texts when no language was learned,
    get ``und`` and 0 and are rejected.  So is text whose cross-entropy lies
    one nat and six standard errors above its language's own.
    """
    kept = F.struct(*[docs[f"`{c}`"] for c in keep or docs.columns]).alias("row")
    inside = text in (keep or docs.columns) and docs.schema[text].dataType == StringType()
    rows = docs.select(kept) if inside else docs.select(kept, docs[text].cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(models))
    return rows.mapInArrow(_identify(shared, text if inside else None), f"row {kind}, lang_pred string, score double, rejected boolean")


def held_out(id_column: str | Column) -> Column:
    """True for the fifth of ids that models must not learn from."""
    key = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0
