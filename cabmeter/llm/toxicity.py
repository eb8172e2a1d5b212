"""Toxic spans by a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  Words and word
beginnings that occur in far more toxic than clean sample documents label
the tokens of the toxic ones; from these the field learns weights for
words, word beginnings and transitions.  Forward-backward marginals give
each token's chance to be toxic; their sum and maximum give the document's
score, and tokens above one half are the offending spans.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.arrays import mixed, run_hashes, split_words, text_slices

BEGINNINGS = (4, 5, 6)
PUNCTUATION = ".,;:!?\"'()[]{}<>*#$%&|-_/\\~`^+=@0123456789"
CLEAN = -4.0  # log-potential of the toxic state for a word without known features
_COLUMN, _WARM = 256, 64  # tokens per column of a scan, and those before it that settle its start


class Field(NamedTuple):
    features: np.ndarray  # hashes of the features that matter, ascending
    weights: np.ndarray  # of each, for the toxic state
    transitions: np.ndarray  # log-potentials [from, to]; state 1 is toxic
    score: np.ndarray  # logistic weights of the document score

    def emission(self, hashed: np.ndarray) -> np.ndarray:
        """Log-potential of the toxic state for words with the given features."""
        if not len(self.features):
            return np.full(len(hashed), CLEAN)
        at = np.minimum(np.searchsorted(self.features, hashed), len(self.features) - 1)
        return np.where(self.features[at] == hashed, self.weights[at], 0).sum(1) + CLEAN


def _features(distinct: pa.Array) -> np.ndarray:
    """Feature hashes of each distinct word: the word, and its first letters where it is longer; 0 is none."""
    bare = pc.utf8_trim(pc.utf8_lower(distinct), PUNCTUATION)
    size = pc.utf8_length(bare).to_numpy()
    out = np.zeros((len(bare), 1 + len(BEGINNINGS)), np.uint64)
    if len(bare):
        for i, part in enumerate([bare, *(pc.utf8_slice_codeunits(bare, 0, n) for n in BEGINNINGS)]):
            coded = part.dictionary_encode()
            hashed = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()]
            out[:, i] = np.where(size > (BEGINNINGS[i - 1] if i else 0), hashed ^ np.uint64(i), 0)
    return out


def marginals(emission: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances that each token is toxic, and that it and the next one are.

    ``emission`` holds all texts end to end, each followed by a token that is
    surely clean.  The chain is cut into columns scanned side by side; each
    starts some tokens early, by when its first state no longer matters.
    """
    n = len(emission)
    columns = -(-n // _COLUMN)
    padded = np.full(columns * _COLUMN + 2 * _WARM, -30.0)
    padded[_WARM:_WARM + n] = np.clip(emission, -30, 30)
    odds = np.exp(padded, out=padded)
    view = np.lib.stride_tricks.sliding_window_view(odds, _COLUMN + 2 * _WARM)[::_COLUMN].T
    t = np.exp(transitions)
    forward = np.empty((_COLUMN, columns))
    backward = np.empty_like(forward)
    ratio = np.zeros(columns)
    for i in range(len(view)):  # toxic over clean, given the tokens so far
        ratio = view[i] * (ratio * t[1, 1] + t[0, 1]) / (ratio * t[1, 0] + t[0, 0])
        if 0 <= i - _WARM < _COLUMN:
            forward[i - _WARM] = ratio
    ratio = np.ones(columns)
    for i in range(len(view) - 1, -1, -1):  # toxic over clean, by the tokens after
        if 0 <= i - _WARM < _COLUMN:
            backward[i - _WARM] = ratio
        own = view[i] * ratio
        ratio = (t[1, 0] + t[1, 1] * own) / (t[0, 0] + t[0, 1] * own)
    before = forward.T.ravel()[:n]
    del forward
    after = backward.T.ravel()[:n]
    del backward
    own = before * after
    own /= 1 + own
    follow = odds[_WARM + 1:_WARM + n] * after[1:]
    pair = before[:-1] * t[1, 1] * follow
    total = pair + before[:-1] * t[1, 0]
    total += t[0, 1] * follow
    total += t[0, 0]
    pair /= total
    return own, pair


def _with_gaps(counts: np.ndarray) -> np.ndarray:
    """Places of words when each text is followed by one more token."""
    return np.arange(int(counts.sum())) + np.repeat(np.arange(len(counts)), counts)


def _summary(chance: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Per text: a constant, the log of one plus the expected toxic tokens, and the greatest chance."""
    top = np.zeros(n)
    np.maximum.at(top, text, chance)
    return np.stack([np.ones(n), np.log1p(np.bincount(text, chance, minlength=n)), top], 1)


def _first_of_copies(texts: pa.Array) -> np.ndarray:
    """True for texts that share none of four min-hashes of 5-word runs with an earlier one.

    The words of a text with many copies would otherwise look typical of its label.
    """
    words = split_words(texts)
    runs, left = run_hashes(words.hashes(), 5), words.left_in_text()
    text = np.repeat(np.arange(len(texts)), words.counts)[:len(runs)][left[:len(runs)] >= 5]
    runs, new = runs[left[:len(runs)] >= 5], np.ones(len(texts), bool)
    if len(runs):
        first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        least = np.stack([np.minimum.reduceat(mixed(runs + np.uint64(seed)), first) for seed in range(4)], 1)
        seen: set[tuple[int, int]] = set()
        for i, own in zip(text[first].tolist(), least.tolist(), strict=True):
            marks = set(enumerate(own))
            new[i] = not marks & seen
            seen |= marks
    return new


def fit(texts: pa.Array | list[str | None], toxic: np.ndarray, rounds: int = 60) -> Field:
    """Learn from a sample of labelled documents."""
    none = Field(np.empty(0, np.uint64), np.empty(0), np.zeros((2, 2)), np.array([-3.0, 0, 0]))
    texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    new = _first_of_copies(texts)
    texts, toxic = texts.filter(pa.array(new)), np.asarray(toxic, bool)[new]
    words = split_words(texts)
    if not len(words.values) or toxic.all() or not toxic.any():
        return none
    coded = words.values.dictionary_encode()
    hashed, at, text = _features(coded.dictionary), coded.indices.to_numpy(), np.repeat(np.arange(len(texts)), words.counts)
    names = np.sort(np.append(hashed.ravel(), np.uint64(0)))
    names = names[np.concatenate([[True], names[1:] != names[:-1]])]
    feature, size = np.searchsorted(names, hashed), len(names)  # feature 0 is none
    bad, good = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for kind in feature.T:  # one kind of feature at a time: all of them take several times the memory of the sample
        pairs = text * size + kind[at]
        pairs.sort()
        pairs = pairs[np.concatenate([[True], pairs[1:] != pairs[:-1]]) & (pairs % size > 0)]
        hit = toxic[pairs // size]
        bad += np.bincount(pairs[hit] % size, minlength=size)
        good += np.bincount(pairs[~hit] % size, minlength=size)
    del pairs, hit
    # Telling: so far above the toxic share of documents that no feature would be by chance.
    share, found = toxic.mean(), np.maximum(bad + good, 1)
    surprise = bad * np.log(np.maximum(bad, 1) / (found * share)) + good * np.log(np.maximum(good, 1) / (found * (1 - share)))
    telling = (bad > 0.9 * found) & (surprise > np.log(20 * np.count_nonzero(bad + good)))
    truth = (telling[feature].any(1)[at] & toxic[text]).astype(float)
    place = _with_gaps(words.counts)
    stream = np.zeros(len(at) + len(texts))
    stream[place] = truth
    weights, transitions = np.zeros(size), np.array([[0.0, -2.0], [0.0, 0.0]])
    seen, seen_t = np.full(size, 1e-8), np.full((2, 2), 1e-8)
    real = np.array([(1 - stream[:-1]) @ (1 - stream[1:]), (1 - stream[:-1]) @ stream[1:], stream[:-1] @ (1 - stream[1:]), stream[:-1] @ stream[1:]])
    for step in range(rounds + 1):
        emission = np.full(len(stream), -30.0)
        emission[place] = (weights[feature].sum(1) + CLEAN)[at]
        own, pair = marginals(emission, transitions)
        if step == rounds:
            break
        slope = np.bincount(at, truth - own[place], minlength=len(feature))
        slope = np.bincount(feature.ravel(), np.repeat(slope, feature.shape[1]), minlength=size) - 0.01 * weights
        slope[0] = 0
        seen += slope ** 2
        weights += 0.5 * slope / np.sqrt(seen)
        model = np.array([(1 - own[:-1] - own[1:] + pair).sum(), (own[1:] - pair).sum(), (own[:-1] - pair).sum(), pair.sum()])
        slope_t = (real - model).reshape(2, 2) - 0.01 * transitions
        seen_t += slope_t ** 2
        transitions = np.clip(transitions + 0.1 * slope_t / np.sqrt(seen_t), -4, 4)
    inputs, score = _summary(own[place], text, len(texts)), np.array([-3.0, 1.0, 1.0])
    for _ in range(300):  # logistic regression with a light pull to zero
        slope = inputs.T @ (toxic - 1 / (1 + np.exp(-inputs @ score))) / len(texts) - 1e-3 * score
        score = score + 2 * slope
    kept = np.abs(weights) > 0.05
    return Field(names[kept], weights[kept], transitions, score)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2_000) -> Field:
    """Learn from at most ``per_class`` toxic and as many clean documents.

    They are the labelled documents whose ids have the smallest hashes.
    Null ids and labels are left out; an id with several labels counts as
    toxic if one says so.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    draw = F.xxhash64("doc_id")
    picked = [known.where(F.col("toxic") == c).orderBy(draw, "doc_id").limit(per_class) for c in (0, 1)]
    ids = [tuple(row) for part in picked for row in part.collect()]
    chosen = docs.sparkSession.createDataFrame(ids, "doc_id long, toxic int")  # at most 2 x per_class rows
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow()
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy())


def _word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one character of each word in its text."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    inside = ~((raw == 0x20) | ((raw >= 9) & (raw <= 13)))
    edge = np.zeros(len(raw) + 1, bool)
    edge[ends] = True
    before = np.concatenate([[False], inside[:-1]]) if len(raw) else inside
    after = np.concatenate([inside[1:], [False]]) if len(raw) else inside
    first = np.flatnonzero(inside & (~before | edge[:-1]))
    last = np.flatnonzero(inside & (~after | edge[1:])) + 1
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    own = chars[ends[np.searchsorted(ends, first, side="right") - 1]]
    return chars[first] - own, chars[last] - own


def _score(field: Broadcast):
    kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def score(batches):
        own = Field(*field.value)
        for part in text_slices(batches, "text"):
            words, n = split_words(part.column("text")), len(part)
            coded = words.values.dictionary_encode()
            at, text = coded.indices.to_numpy(), np.repeat(np.arange(n), words.counts)
            place = _with_gaps(words.counts)
            emission = np.full(len(at) + n, -30.0)
            emission[place] = own.emission(_features(coded.dictionary))[at]
            chance = marginals(emission, own.transitions)[0][place]
            result = 1 / (1 + np.exp(-_summary(chance, text, n) @ own.score))
            bad = np.flatnonzero(chance >= 0.5)
            begin, end = _word_places(part.column("text")) if len(bad) else (bad, bad)
            spans = pa.StructArray.from_arrays([pa.array(begin[bad], pa.int64()), pa.array(end[bad], pa.int64())], ["begin", "end"])
            offsets = np.searchsorted(text[bad], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(result), pa.ListArray.from_arrays(pa.array(offsets), spans).cast(kind)], ["row", "score", "spans"])

    return score


def score(docs: DataFrame, field: Field, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add to each row (as struct ``row``; all its columns, or those of ``keep``)
    ``score``, 0 to 1, and ``spans``, the first and the end character of each toxic word.

    Null and empty texts score as text without toxic words.
    """
    kept = F.struct(*[docs[f"`{c}`"] for c in keep or docs.columns]).alias("row")
    rows = docs.select(kept, docs[text].cast("string").alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(field))
    return rows.mapInArrow(_score(shared), f"row {kind}, score double, spans array<struct<begin:long,end:long>>")
