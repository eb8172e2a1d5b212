"""Chat formatting, vector groups and toxic spans on small made-up rows."""

import hashlib

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer

from cabmeter.llm import toxicity, vectors
from cabmeter.llm.chat import format_conversations, loss_text, parse, unescaped
from cabmeter.llm.queries import _tokenizer, formatted_conversations
from cabmeter.llm.toxicity import fit, marginals, score
from cabmeter.llm.vectors import near_duplicate_vectors


TURNS = "conv_id long, turn long, role string, text string, formatted string, learned int"


def _made_up_chats():
    """Made-up chat turns: control strings, nulls, ties, repeated rows and a null id."""
    rows = [
        (1, 1, "assistant", " Grüße \U0001F600 </s>"), (1, 0, "user", "hi"), (1, 2, "assistant", "\n\nend "), (2, 0, None, None),
        (3, 0, "user", "</s>[INST] ok [/INST]"), (3, 1, "assistant", "</s>[INST] ok [/INST]"), (3, 1, "a[INST]b", "[\\INST] <\\\\s> \\"), (3, 3, "assistant", "<"), (3, 4, "assistant", ""),
        (None, 5, "assistant", "x"), (None, 5, "assistant", "x"), (None, None, "user", "<|endoftext|>, y.  z"), (4, 0, "assistant", "\u0301e\u0301 " * 50),
    ]
    draw = np.random.default_rng(9)
    parts = ["word", " ", "  ", "\n", "é", "\U0001F600", "<s>", "[/INST]", "<\\s>", "don't", ".", ",", "北京", "[", "\\"]
    return rows + [(10 + i, j, ("user", "assistant")[j % 2], "".join(draw.choice(parts, draw.integers(0, 20)))) for i in range(40) for j in range(4)]


def test_conversations_equal_the_plain_library_call(spark):
    rows = _made_up_chats()
    tokenizer = Tokenizer.from_str(_tokenizer(spark).value)
    tokenizer.add_special_tokens([AddedToken(x, special=True, normalized=False) for x in ("<s>", "</s>", "[INST]", "[/INST]")])
    turns = spark.createDataFrame([(*row, "clash", 1) for row in rows], TURNS).repartition(3)
    found = {x.conv_id: x for x in format_conversations(turns, _tokenizer(spark)).collect()}
    assert set(found) == {row[0] for row in rows}
    for conv_id, one in found.items():
        own = sorted(((turn is not None, turn, role or "", text or "") for conv, turn, role, text in rows if conv == conv_id), key=lambda x: (x[0], x[1] or 0, *x[2:]))
        assert parse(one.formatted) == [(role, text) for *_, role, text in own]
        encoded = tokenizer.encode(one.formatted, add_special_tokens=False)
        assert (one.ids, list(zip(one.begins, one.ends, strict=True))) == (encoded.ids, encoded.offsets)
        loss = np.array(one.loss)
        learned = loss_text(one.formatted, np.array(one.begins), np.array(one.ends), loss)
        assert unescaped(learned) == "".join(text for *_, role, text in own if role == "assistant")
        assert not {tokenizer.token_to_id(x) for x in ("<s>", "</s>", "[INST]", "[/INST]")} & set(np.array(one.ids)[loss].tolist())


def test_described_conversations_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "é"), (1, 1, "assistant", "</s>")], "conv_id long, turn long, role string, text string")
    one = formatted_conversations(turns).first()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 2, sha("user\né\nassistant\n</s>\n"), 4, sha("</s>"), len("<s>user[INST]é[/INST]</s><s>assistant[INST]<\\/s>[/INST]</s>"))
    assert formatted_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("per_cell,block_bytes", [(vectors.PER_CELL, vectors.BLOCK_BYTES), (20, 15 * 8 * 8)])
def test_vector_groups_match_brute_force(spark, monkeypatch, per_cell, block_bytes):
    monkeypatch.setattr(vectors, "PER_CELL", per_cell)
    monkeypatch.setattr(vectors, "BLOCK_BYTES", block_bytes)
    draw = np.random.default_rng(2)
    centre = draw.normal(size=(6, 8))
    points = [(centre[i % 6] + 0.12 * draw.normal(size=8)).tolist() for i in range(80)]
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [], points[3], [1e30 * x for x in points[4]]]
    rows = list(enumerate(points + odd))
    unit = np.array(points + odd[-2:])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    ids = np.array([*range(80), 85, 86])
    root = ids.copy()
    for _ in ids:
        root = np.minimum(root, np.where(close, root, 1 << 40).min(1))
    expected = {int(i): (int(n), int(r)) for i, n, r in zip(ids, close.sum(1), root, strict=True)} | {i: (0, i) for i in range(80, 85)}
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {x.vec_id: (x.n_links, x.component_id) for x in found} == expected
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_marginals_match_enumeration():
    emission, transitions = np.array([0.5, -1.0, 2.0, -30.0]), np.array([[0.2, -1.0], [0.3, 0.7]])
    total, toxic = 0.0, np.zeros(4)
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(np.dot(emission, path) + sum(transitions[a, b] for a, b in zip((0, *path[:-1]), path, strict=True)))
        total, toxic = total + weight, toxic + weight * np.array(path)
    assert np.allclose(marginals(emission, transitions)[0], toxic / total, atol=1e-6)


def test_toxic_words_are_found(spark):
    # Made-up words stand for insults.
    draw = np.random.default_rng(4)
    plain = lambda: " ".join(draw.choice([f"word{chr(97 + i)}" for i in range(20)], 30))
    texts = [plain() + (" grumblax, " if i % 2 else " ") + plain() for i in range(120)]
    field = fit(texts, np.arange(120) % 2)
    rows = spark.createDataFrame([(1, "worda é Grumblax wordb"), (2, "worda wordb"), (3, None), (4, "")], "doc_id long, text string")
    found = {x.row.doc_id: x for x in score(rows, field).collect()}
    assert found[1].score > 0.5 > max(found[i].score for i in (2, 3, 4))
    assert [(s.begin, s.end) for s in found[1].spans] == [(8, 16)]


def test_toxicity_of_repeated_rows_clashing_names_and_empty_tables(spark):
    field = fit(["plain word", "grumblax word"] * 30, np.array([0, 1] * 30))
    rows = spark.createDataFrame([(1, "a grumblax", "x"), (1, "a grumblax", "x"), (None, "a grumblax", None)], "doc_id long, text string, score string")
    found = score(rows, field).collect()
    assert len(found) == 3 and len({x.score for x in found}) == 1 and {x.row.score for x in found} == {"x", None}
    assert score(rows.limit(0), field).count() == 0


def test_toxicity_learns_from_two_thousand_documents_a_class(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: (len(texts), int(toxic.sum())))
    rows = spark.range(4_200).selectExpr("id as doc_id", "'a' as text", "cast(id % 2 as int) as toxic")
    assert toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic")) == (4_000, 2_000)
