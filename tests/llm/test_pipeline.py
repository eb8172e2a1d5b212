"""Each stage of the corpus pipeline on made-up documents, and the text that cuts leave."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cabmeter.llm.arrays import cut_words, split_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, n=120):
    draw = random.Random(seed)
    words = ["".join(draw.choices("etaoinshr", k=draw.randint(2, 8))) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 9]) for i in range(0, n, 9))


def _frame(spark, texts):
    rows = [(i, text, "en", None, len(text or "")) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    items = [("a", " ".join(_prose(50, 13).split())), ("b", None), ("c", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def _texts(frame):
    return sorted(((row.doc_id, row.text) for row in frame.collect()), key=repr)


def test_cut_words_leaves_the_rest_as_it_was():
    draw = random.Random(4)
    for _ in range(300):
        texts = ["".join(draw.choices(["a", "bé", "c", " ", "\n", "  ", "\t"], k=draw.randint(0, 25))) for _ in range(3)] + [None]
        words = split_words(pa.array(texts))
        keep = np.array([draw.random() < 0.6 for _ in range(int(words.counts.sum()))], bool)
        expected, at = [], 0
        for text in texts:
            spans = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text or "")]
            own, at = keep[at:at + len(spans)], at + len(spans)
            out, place, i = "", 0, 0
            while i < len(spans):
                if own[i]:
                    i += 1
                    continue
                start = spans[i][0]
                while i < len(spans) and not own[i]:
                    i += 1
                out, place = out + (text or "")[place:start], spans[i - 1][1]
                place += (text or "")[place:place + 1] == " "
            expected.append(out + (text or "")[place:])
        assert cut_words(pa.array(texts), words, keep).to_pylist() == expected


def test_language_stage_drops_what_has_no_language(spark, folder):
    docs = _frame(spark, [(i, _prose(i)) for i in range(8)] + [(8, None), (9, ""), (10, "123 !?"), (3, _prose(3))])
    kept = corpus_pipeline.known_language(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _texts(kept) == sorted([(i, _prose(i)) for i in [*range(8), 3]], key=repr)


def test_near_copies_leave_one_document(spark, folder):
    near = _prose(1).split(" ")
    near[40] = "changed"
    texts = [(5, _prose(1)), (2, " ".join(near)), (7, _prose(1)), (7, _prose(1)), (4, _prose(2)), (9, None), (10, None), (11, "")]
    kept = corpus_pipeline.distinct_documents(spark, _frame(spark, texts), folder)
    assert _texts(kept) == sorted([(2, " ".join(near)), (4, _prose(2)), (9, None), (10, None), (11, "")], key=repr)


def test_cut_passages_leave_other_lines(spark, folder):
    shared, own = _prose(9, 30), _prose(10, 30)
    texts = [(1, f"first\n{shared}\nend"), (2, f"{own}\n\n{shared}\n\n  - one\n  - two"), (3, shared), (4, None), (5, "")]
    kept = corpus_pipeline.without_repeated_passages(spark, _frame(spark, texts), folder)
    assert _texts(kept) == sorted([(1, texts[0][1]), (2, f"{own}\n\n\n\n  - one\n  - two"), (4, None), (5, "")], key=repr)
    assert {row.doc_id: row.n_chars for row in kept.collect()}[2] == len(f"{own}\n\n\n\n  - one\n  - two")


def test_benchmark_stage_drops_contaminated_documents(spark, folder):
    item = _prose(50, 13)
    texts = [(1, f"before {item} after"), (1, f"before {item} after"), (2, _prose(3)), (3, _prose(4, 600) + item), (4, None), (5, "")]
    kept = corpus_pipeline.without_benchmarks(spark, _frame(spark, texts), folder)
    assert _texts(kept) == sorted([(2, _prose(3)), (3, texts[3][1]), (4, None), (5, "")], key=repr)


def test_packing_stage_keeps_every_document(spark, folder):
    texts = [(1, _prose(1)), (1, _prose(1)), (2, _prose(2, 2000)), (3, None), (4, "")]
    packed = corpus_pipeline.packed(spark, _frame(spark, texts), folder)
    assert sorted(row.doc_id for row in packed.where("piece = 0").collect()) == [1, 1, 2, 3, 4]
    assert packed.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 1024


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_accept_an_empty_table(spark, folder, name, stage):
    assert stage(spark, _frame(spark, [(1, "x")]).limit(0), folder).count() == 0
