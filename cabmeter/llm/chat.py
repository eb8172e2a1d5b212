"""Chat transcripts as training text, with a loss mask aligned to token offsets.

A turn reads ``<s>role[INST]text[/INST]</s>``.  Control strings inside a
role or text get a backslash behind their first character, and one more if
they have some already, which is undone when reading.  Spark renders whole
conversations and notes how long each turn's parts are; each conversation is
then encoded once.  The four control strings are tokens of their own, so
tokens never reach across a turn's edge, and the tokens under the loss are
found by binary search of the sorted turn spans in the sorted token offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.arrays import text_slices
from cabmeter.llm.tokens import encoder, token_bytes

CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
_INSIDE = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _INSIDE.pattern, r"$1\\$2$3")


def unescaped(text: str) -> str:
    return _INSIDE.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    return [(unescaped(role), unescaped(body)) for role, body in _TURN.findall(text)]


def rendered(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, text`` and, in bytes, the ``heads`` and
    ``bodies`` of its turns: what comes before each turn's text, and the text if its
    role is ``learned``, else 0."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(F.struct(F.col("turn"), role.alias("role"), text.alias("text")))).alias("turns"))
    parts = F.transform("turns", lambda turn: F.struct(
        F.concat(F.lit("<s>"), escaped(turn["role"]), F.lit("[INST]")).alias("head"), escaped(turn["text"]).alias("body"), (turn["role"] == learned).alias("learned"),
    ))
    whole = whole.select("conv_id", parts.alias("parts"))
    return whole.select(
        "conv_id", F.array_join(F.transform("parts", lambda part: F.concat(part["head"], part["body"], F.lit("[/INST]</s>"))), "").alias("text"),
        F.transform("parts", lambda part: F.octet_length(part["head"])).alias("heads"), F.transform("parts", lambda part: F.octet_length(part["body"])).alias("bodies"),
        F.transform("parts", lambda part: part["learned"]).alias("learned"),
    )


def masked_tokens(begins: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in a span; token offsets and spans (n x 2) ascend."""
    change = np.zeros(len(begins) + 1, np.int64)
    spans = spans[spans[:, 0] < spans[:, 1]]
    np.add.at(change, np.searchsorted(ends, spans[:, 0], side="right"), 1)
    np.add.at(change, np.searchsorted(begins, spans[:, 1], side="left"), -1)
    return np.cumsum(change)[:-1] > 0


def _format(tokenizer_json: Broadcast):
    def format_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, size_of = encoder(tokenizer_json, CONTROL), token_bytes(tokenizer_json.value, CONTROL)
        tail = len("[/INST]</s>")
        for batch in text_slices(batches, "text", max_bytes=4 << 20):
            text = batch.column("text").cast(pa.binary())
            raw = np.frombuffer(b"".join(text.to_pylist()), np.uint8)
            ids, counts = encode(batch.column("text"))
            # In bytes of all texts of the slice one after the other.
            ends = np.cumsum(size_of[ids])
            begins = ends - size_of[ids]
            heads, bodies, learned = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("heads", "bodies", "learned"))
            turn_ends = np.cumsum(heads.astype(np.int64) + bodies + tail)
            spans = np.stack([turn_ends - tail - bodies, turn_ends - tail], 1)[learned.astype(bool)]
            loss = masked_tokens(begins, ends, spans)
            # From bytes to characters of each text; tokens that share a character's bytes share its offsets.
            characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            cuts = np.concatenate([[0], np.cumsum(counts)])
            first = np.repeat(characters[np.append(begins, len(raw))[cuts[:-1]]], counts)
            lists = {"ids": ids.astype(np.int32), "begins": (characters[begins + 1] - 1 - first).astype(np.int32), "ends": (characters[ends] - first).astype(np.int32), "loss": loss}
            offsets = pa.array(cuts.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("text"), *[pa.ListArray.from_arrays(offsets, pa.array(values)) for values in lists.values()]],
                ["conv_id", "formatted", *lists],
            )

    return format_


def format_conversations(turns: DataFrame, tokenizer_json: Broadcast, learned: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text):
    ``conv_id, formatted, ids``, each token's ``begins`` and ``ends`` in the
    characters of ``formatted``, and ``loss``, true for tokens of texts whose
    role is ``learned``.

    Null roles and texts are empty; rows with a null id form one
    conversation.  Repeated rows stay; equal turn numbers are ordered by role
    and text.  A conversation is one training example, so its turns meet in
    one row.
    """
    return rendered(turns, learned).mapInArrow(
        _format(tokenizer_json), "conv_id long, formatted string, ids array<int>, begins array<int>, ends array<int>, loss array<boolean>"
    )


def loss_text(formatted: str, begins: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> str:
    """All text under the mask: one stretch of characters for each run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], loss, [False]]).astype(np.int8)))
    return "".join(formatted[begins[a]:ends[b - 1]] for a, b in edges.reshape(-1, 2).tolist())
