"""Ranked search, periodic runs and quality rules against brute force, on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from cabmeter.llm import lexical
from cabmeter.llm.lexical import search
from cabmeter.llm.periodic import periodic_runs, strongest, text_runs
from cabmeter.llm.quality import RULES, Rule, judged, measured

SCHEMA = "doc_id long, text string, n_words string, row string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["The", "of", "and", "été", "naïve", "x1", "北京", "a b", "Zoo", "run", "far", "old", "new", "##", "|"]
    texts = [None, "", " \n\t ", "One", "one, ONE; one!", "no\n\nno\nno \nyes"]
    texts += [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(60)]
    texts += [" ".join(draw.choices(words, k=7) * 9) + "\nend of it", texts[9], texts[9], "word " * 3000 + "tail"]
    found = [(i, text, "clash", None) for i, text in enumerate(texts)]
    return found + [found[8], (None, texts[9], "no id", None), (4, "another text under a used id", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _terms(text):
    plain = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in plain]


def _ranked(rows, items, best):
    counts = [(row[0], Counter(_terms(row[1]))) for row in rows]
    some = [c for _, c in counts if c]
    n_docs, n_terms = len(some), sum(sum(c.values()) for c in some)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(_terms(text))
    expected = []
    for item_id, terms in wanted.items():
        scored = []
        for doc_id, tally in counts:
            length = 10 + 90 * sum(tally.values()) * n_docs // max(n_terms, 1)
            score = 0
            for term in terms & set(tally):
                df = sum(term in c for c in some)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * tally[term] // (1000 * tally[term] + 8 * length))
            if score:
                scored.append((-score, doc_id is None, doc_id))
        expected += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored)[:best], 1)]
    return sorted(expected, key=repr)


ITEMS = [(1, "The old ZOO, été"), (2, "absent words only"), (3, None), (4, "one"), (None, "new 北京"), (5, "a b"), (5, "far tail"), (4, "one")]


@pytest.mark.parametrize("block", [2_000, 2])
def test_search_equals_brute_force(spark, docs, rows, monkeypatch, block):
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", block)
    found = search(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), best=4)
    assert sorted(map(tuple, found.collect()), key=repr) == _ranked(rows, ITEMS, 4)


def test_search_without_documents_or_items(spark, docs):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []


def _runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_brute_force_on_drawn_texts():
    draw = random.Random(11)
    total = 0
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 4)):
            words, size = [], draw.choice([0, 30, 200, 400])
            while len(words) < size:
                period, letters = draw.choice([1, 2, 3, 5, 7, 8, 9, 12, 16, 17, 31, 64]), draw.choice([1, 2, 3, 50])
                unit = draw.choice([[draw.randrange(letters) for _ in range(period)], [0] * (period - 1) + [1]])
                words += (unit * 6)[:draw.randint(1, 5 * period)]
            texts.append(words)
        hashes = (np.array(sum(texts, []), np.uint64) + np.uint64(7)) * np.uint64(0x9E3779B97F4A7C15)
        expected = {i: found for i, words in enumerate(texts) if (found := _runs(words))}
        assert text_runs(hashes, np.array([len(words) for words in texts])) == expected
        total += sum(map(len, expected.values()))
    assert total > 500


def test_strongest_run_compares_exact_ratios():
    assert strongest([(0, 30, 10), (50, 24, 8), (90, 24, 8)]) == (0, 30, 10)
    assert strongest([(0, 30, 10), (50, 25, 8), (90, 25, 8)]) == (50, 25, 8)


def test_periodic_runs_of_documents(docs, rows):
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, len(words), runs, " ".join(word for i, word in enumerate(words) if i not in gone)))
    found = [(row.row.doc_id, row.n_words, [tuple(run) for run in row.runs], row.collapsed_text) for row in periodic_runs(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert sum(bool(row[2]) for row in found) >= 2
    assert periodic_runs(docs.limit(0)).collect() == []


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    again = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again)


def test_quality_counts_equal_brute_force(docs, rows):
    found = measured(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(((row[0], *_counts(row[1])) for row in rows), key=repr)


def test_quality_verdicts(spark, docs):
    good = "the cat sat on the mat and it was happy to be there with all of its friends"
    texts = {"good": good, "short": "the cat", "symbols": " ".join(f"{w}###" for w in good.split()), "again": f"{good}\n" * 4, "none": None}
    found = judged(spark.createDataFrame(list(texts.items()), "name string, text string")).collect()
    assert {row.row.name: (row.base_failed, row.failed, row.kept) for row in found} == {
        "good": (False, [], True), "short": (True, ["few words"], False), "symbols": (False, ["symbols"], False),
        "again": (True, ["repeated words", "repeated lines"], False), "none": (True, ["few words"], False),
    }
    assert judged(docs.limit(0)).collect() == []
    strict = judged(docs, rules=[*RULES, Rule("any", "n_words", "one", most=0)])
    assert strict.where("kept").count() == 0


def test_quality_plan_has_no_python(docs):
    plan = judged(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
