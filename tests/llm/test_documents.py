"""Document operators against brute force, on small made-up rows with nulls, copies and ties."""

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabmeter.llm import decontaminate
from cabmeter.llm.decontaminate import contamination
from cabmeter.llm.language import identify, train
from cabmeter.llm.ngram_join import near_duplicates
from cabmeter.llm.packing import best_fit, pack_documents
from cabmeter.llm.passages import cut_repeated_passages
from cabmeter.llm.sharding import interleave
from cabmeter.llm.token_files import EliasFano, document_at, read_token_files, write_token_files
from cabmeter.llm.tokens import tokenizer_file
from cabmeter.session import new_work_dir

SCHEMA = "doc_id long, text string, source string, key int, n_words string"
ITEMS = "item_id long, text string"


def _made_up() -> list[tuple]:
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    shared = " ".join(draw.choices(words, k=30))
    base = draw.choices(words, k=120)
    texts = [None, "", " \n", "one", "a a a a a a a a a a a a a a a a a a a a a a a a a", "Café noir, Été.\n\nnext  line ", "<|endoftext|> it's"]
    for i in range(12):
        near = list(base)
        near[i * 7] = f"new{i}"
        texts += [" ".join(near), f"{shared} " + " ".join(draw.choices(words, k=40)), " ".join(base)]
    texts.append("a <|endoftext|> b,<|endoftext|>\n<|endoftext|>. c")
    rows = [(i, text, f"s{i % 3}" if i % 5 else None, i, "clash") for i, text in enumerate(texts)]
    return rows + [rows[8], (None, texts[9], "s0", 1, "clash"), (3, "another text under a used id", "s1", 2, None)]


@pytest.fixture(scope="module")
def rows():
    return _made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _order(rows):
    return sorted(rows, key=repr)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs, rows):
    id_ = lambda x: -(1 << 63) if x is None else x
    first = {}
    for doc_id, text, *_ in rows:
        words = _words(text)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            first[window] = min(first.get(window, (id_(doc_id), i)), (id_(doc_id), i))
    expected = []
    for doc_id, text, *_ in rows:
        words = _words(text)
        cut = {j for i in range(len(words) - 19) if first[tuple(words[i:i + 20])] < (id_(doc_id), i) for j in range(i, i + 20)}
        expected.append((doc_id, len(words), len(cut), " ".join(w for j, w in enumerate(words) if j not in cut)))
    found = cut_repeated_passages(docs).select("rest.doc_id", "n_words", "n_removed", "kept_text").collect()
    assert _order(map(tuple, found)) == _order(expected)


def test_near_duplicates(docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = _words(text.lower() if text else text)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for _ in rows:  # spread the smallest place over links until nothing can change
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    ids = defaultdict(list)
    for place, row in zip(root, rows, strict=True):
        ids[place].append(row[0])
    least = {place: min((x for x in own if x is not None), default=None) for place, own in ids.items()}
    found = near_duplicates(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert _order(map(tuple, found)) == _order((row[0], len(own), least[place]) for row, own, place in zip(rows, sets, root, strict=True))


def test_token_files_round_trip(spark, docs, rows, tokenizer_path):
    path = new_work_dir(spark, "test-tokens")
    write_token_files(docs, path, tokenizer_file(spark, tokenizer_path))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [(row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [0]) for row in rows]
    found = sorted(read_token_files(spark, path).collect(), key=lambda x: x.start)
    assert _order((x.doc_id, np.frombuffer(x.ids, "<u4").tolist()) for x in found) == _order(expected)
    assert [x.start for x in found] == [0, *np.cumsum([x.n_tokens for x in found])[:-1].tolist()]
    known = [x.doc_id for x in found if x.doc_id is not None]
    assert known == sorted(known)


def test_single_documents_are_found_by_position(spark, docs, rows, tokenizer_path):
    path, batch = new_work_dir(spark, "test-lookup"), "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch)
    spark.conf.set(batch, "2")  # several segments in each part
    try:
        write_token_files(docs, path, tokenizer_file(spark, tokenizer_path))
    finally:
        spark.conf.set(batch, usual)
    found = sorted(read_token_files(spark, path).collect(), key=lambda x: x.start)
    for i in (0, 1, 2, 9, 20, len(rows) - 1):
        doc_id, ids = document_at(spark, path, i)
        assert (doc_id, ids.tobytes()) == (found[i].doc_id, bytes(found[i].ids))
    for i in (-1, len(rows)):
        with pytest.raises(IndexError):
            document_at(spark, path, i)


def test_elias_fano_finds_every_value():
    values = np.cumsum(np.random.default_rng(1).integers(0, 900, 1000))
    coded = EliasFano.encode(values)
    assert (coded.decode() == values).all()
    assert [coded.select(i) for i in range(1000)] == values.tolist()
    assert len(coded.low) + len(coded.high) + len(coded.samples) < 2 * len(values)


def test_packing_keeps_every_id_and_the_size(spark, docs, rows, tokenizer_path):
    found = pack_documents(docs, tokenizer_file(spark, tokenizer_path), size=100).collect()
    by_sequence = defaultdict(list)
    for x in found:
        assert x.length == len(x.ids) // 4 and (x.piece == 0 or x.length == 100)
        by_sequence[x.sequence_id].append((x.offset, x.length))
    for own in by_sequence.values():
        own.sort()
        assert [a for a, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1].tolist()] and sum(n for _, n in own) <= 100
    assert len({(x.doc_id) for x in found}) == len({row[0] for row in rows})
    assert len(by_sequence) <= 1.15 * sum(x.length for x in found) / 100 + 1
    # Documents with an id of their own have the tokenizer's ids and the end id, in order.
    tokenizer, ids = Tokenizer.from_file(tokenizer_path), [row[0] for row in rows]
    for doc_id, text, *_ in rows:
        if ids.count(doc_id) == 1:
            pieces = sorted((x for x in found if x.doc_id == doc_id), key=lambda x: x.piece)
            assert np.frombuffer(b"".join(x.ids for x in pieces), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            assert [x.start for x in pieces] == [0, *np.cumsum([x.length for x in pieces])[:-1].tolist()]


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = best_fit(np.array([6, 7, 3, 4]), 10)
    assert bins[0] == bins[3] and bins[1] == bins[2] and offsets.tolist() == [0, 0, 7, 6]


def test_shards_match_the_mixture(spark):
    rows = spark.range(1000).selectExpr("id doc_id", "if(id % 3 = 0, 'big', concat('s', id % 7)) source", "'x' shard")
    found = interleave(rows, 8).toPandas()
    assert set(found.groupby("shard").size()) == {125}
    assert all(sorted(own) == list(range(125)) for _, own in found.groupby("shard")["slot"])
    big = found[[row.source == "big" for row in found["row"]]].groupby("shard").size()
    assert big.max() - big.min() <= 2


def test_benchmark_windows(spark, docs, rows):
    text = " ".join(_words(rows[7][1])[10:40]).upper()
    items = spark.createDataFrame([(1, text), (2, "ONE"), (3, ""), (4, None), (5, "not in any document at all")], ITEMS)
    found = {(x.doc_id, x.n_words): x for x in contamination(docs, items).collect()}
    assert found[7, 120].n_hit == 30 and found[7, 120]["items"] == ["1"] and found[7, 120].contaminated
    assert found[3, 1].contaminated and found[3, 1]["items"] == ["2"]
    assert found[0, 0].n_hit == 0 and not found[0, 0].contaminated
    assert contamination(docs, items).count() == len(rows)


@pytest.mark.parametrize("block", [decontaminate.BROADCAST_BYTES, 3_000])
def test_contamination_equals_brute_force(spark, docs, rows, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", block)  # the smaller size needs several blocks
    fold = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
    texts = [" ".join(split(rows[i][1])[a:b]) for i, a, b in ((7, 10, 40), (8, 0, 35), (9, 90, 103), (7, 5, 12), (11, 20, 60))]
    items = [*enumerate(texts), (7, "A a. A"), (8, ""), (9, None), (None, "next line"), (0, texts[0]), (12, "not in any document")]
    windows = defaultdict(set)
    for item_id, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(item_id)
    expected = []
    for doc_id, text, *_ in rows:
        words, hit, found = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        expected.append((doc_id, len(words), len(hit), sorted(str(x) for x in found if x is not None), len(hit) > 0 and 20 * len(hit) >= len(words)))
    found = contamination(docs, spark.createDataFrame(items, ITEMS))
    assert _order(map(tuple, found.select("doc_id", "n_words", "n_hit", "items", "contaminated").collect())) == _order(expected)


def test_languages_and_rejection(spark):
    # Two made-up languages with letters of their own.
    draw = random.Random(3)
    say = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(40))
    learned = spark.createDataFrame([(say("abcde"), "one") for _ in range(30)] + [(say("vwxyz"), "two") for _ in range(30)] + [("abc", None)], "text string, lang string")
    texts = spark.createDataFrame([(1, say("abcde"), "x"), (2, say("vwxyz"), "x"), (3, "12 34 !", "x"), (4, None, "x"), (5, say("klmnop"), "x")], "doc_id long, text string, score string")
    found = {x.row.doc_id: x for x in identify(texts, train(learned)).collect()}
    assert [found[i].lang_pred for i in range(1, 5)] == ["one", "two", "und", "und"]
    assert [found[i].rejected for i in range(1, 6)] == [False, False, True, True, True]


def test_letters_beyond_the_basic_plane(spark):
    # Made-up words in Adlam letters, and a text of nothing but emoji.
    draw = random.Random(6)
    say = lambda letters: " ".join("".join(draw.choices(letters, k=5)) for _ in range(40))
    adlam = "".join(map(chr, range(0x1E922, 0x1E92A)))
    learned = spark.createDataFrame([(say(adlam), "ff") for _ in range(30)] + [(say("abcde"), "one") for _ in range(30)], "text string, lang string")
    texts = spark.createDataFrame([(1, say(adlam)), (2, say(adlam).upper()), (3, "\U0001F914 \U0001F914\U0001F914")], "doc_id long, text string")
    found = {x.row.doc_id: (x.lang_pred, x.rejected) for x in identify(texts, train(learned)).collect()}
    assert found == {1: ("ff", False), 2: ("ff", False), 3: ("und", True)}


def test_short_texts_that_one_rare_letter_tells_apart(spark):
    # Made-up languages: the same words but for one ideograph each, out of a thousand.
    signs = [chr(0x4E00 + i) for i in range(1000)]
    learned = [(f"ab{sign}ba " * 3, f"lang{i % 2}") for i, sign in enumerate(signs)]
    texts = spark.createDataFrame([(i, f"ab{sign}ba") for i, sign in enumerate(signs)], "doc_id long, text string")
    models = train(spark.createDataFrame(learned, "text string, lang string"))
    assert all(x.lang_pred == f"lang{x.row.doc_id % 2}" for x in identify(texts, models).collect())


def test_very_long_texts(spark):
    draw = np.random.default_rng(8)
    text = " ".join(map("w{}".format, draw.integers(0, 50_000, 300_000)))
    docs = spark.createDataFrame([(1, text, "en"), (2, text + " end", "en"), (3, "short", "en")], "doc_id long, text string, lang string")
    assert {x.doc_id: x.component_id for x in near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 3}
    cut = {x.rest.doc_id: (x.n_words, x.n_removed, x.kept_text) for x in cut_repeated_passages(docs).collect()}
    assert cut[1][:2] == (300_000, 0) and cut[2] == (300_001, 300_000, "end")
    items = spark.createDataFrame([(7, " ".join(text.split()[200_000:200_020]))], ITEMS)
    assert {x.doc_id: x.n_hit for x in contamination(docs, items).collect()} == {1: 20, 2: 20, 3: 0}
    assert {x.row.doc_id: x.lang_pred for x in identify(docs, train(docs)).collect()} == {1: "en", 2: "en", 3: "en"}


def test_empty_tables(spark, tokenizer_path):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], ITEMS)
    file, path = tokenizer_file(spark, tokenizer_path), new_work_dir(spark, "test-empty")
    write_token_files(none, path, file)
    models = train(spark.createDataFrame([], "text string, lang string"))
    for found in (
        cut_repeated_passages(none), near_duplicates(none), pack_documents(none, file), read_token_files(spark, path),
        interleave(none, 4), contamination(none, items), identify(none, models),
    ):
        assert found.count() == 0
