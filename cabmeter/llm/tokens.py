"""Token ids of whole text columns with the ``tokenizers`` library.

A byte-level BPE tokenizer first cuts a text into pre-tokens.  A single
blank or line break between two other characters always starts one, and so
does a comma or full stop behind a letter.  So a
text can be cut there, each distinct piece encoded once, and the ids put
together again; a corpus repeats most of its pieces.
"""

from __future__ import annotations

import os
import sys
import types
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from cabmeter.llm.arrays import ragged

# Pieces whose ids a worker remembers: two generations of this many, the older one dropped when the newer is full.
REMEMBERED = 500_000

Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenizer_file(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's JSON file (a few MB) for all executors, which need not see ``path``."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut where a pre-token surely starts, with the number of pieces of each."""
    n = len(texts)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    cut = np.zeros(len(raw) + 2, bool)
    # Neighbours known not to be white space: printable ASCII, and letters whose first byte starts no white-space character.
    ascii_ = (raw > 0x20) & (raw < 0x7F)
    lead = (raw >= 0xC3) & (raw <= 0xDF)
    after = ascii_ | lead | (raw >= 0xE4)
    before = ascii_.copy()
    before[1:] |= (raw[1:] >= 0x80) & lead[:-1]
    gap = np.flatnonzero((raw[1:-1] == 0x20) | (raw[1:-1] == 0x0A)) + 1
    gap = gap[before[gap - 1] & after[gap + 1]]
    cut[gap] = True
    cut[gap[raw[gap] == 0x0A] + 1] = True
    letter = ((raw | 0x20) >= 0x61) & ((raw | 0x20) <= 0x7A)
    cut[1:len(raw)] |= letter[:-1] & ((raw[1:] == 0x2C) | (raw[1:] == 0x2E))
    cut[ends] = True
    starts = np.flatnonzero(cut[:len(raw)])
    pieces = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(raw)).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(raw))
    )
    return pieces, np.diff(np.searchsorted(starts, ends))


def token_bytes(tokenizer_json: str, control: tuple[str, ...] = ()) -> np.ndarray:
    """How many bytes of text each id stands for.

    A byte-level vocabulary writes every byte as one character; added tokens are plain text.
    """
    from tokenizers import Tokenizer

    tokenizer = _with_control(Tokenizer.from_str(tokenizer_json), control)
    sizes = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True), np.int64)
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        sizes[number] = len(token)
    for number, token in tokenizer.get_added_tokens_decoder().items():
        sizes[number] = len(token.content.encode())
    return sizes


def _with_control(tokenizer, control: tuple[str, ...]):
    from tokenizers import AddedToken

    tokenizer.add_special_tokens([AddedToken(x, special=True, normalized=False) for x in control])
    return tokenizer


def encoder(tokenizer_json: Broadcast, control: tuple[str, ...] = ()) -> Encode:
    """A function from texts (null: empty) to all their ids in order and the number of ids of each text.

    Each string of ``control`` (without blanks, line breaks, commas or full stops) is a token of its own.
    As the library does, a special token's string inside a text becomes that token.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer

    # Kept among the worker's modules, where later tasks of the same worker find it.
    kept = sys.modules.setdefault("_cabmeter_encoders", types.ModuleType("_cabmeter_encoders")).__dict__
    source = (tokenizer_json.value, control)
    if kept.get("source") != source:
        kept.update(source=source, tokenizer=_with_control(Tokenizer.from_str(source[0]), control), new={}, old={})

    def ids_of(distinct: list[str]) -> list[bytes]:
        new, old = kept["new"], kept["old"]
        missing = []
        for piece in distinct:
            if piece not in new:
                if piece in old:
                    new[piece] = old[piece]
                else:
                    missing.append(piece)
        for start in range(0, len(missing), 20_000):
            some = missing[start:start + 20_000]
            for piece, encoded in zip(some, kept["tokenizer"].encode_batch_fast(some, add_special_tokens=False), strict=True):
                new[piece] = array("I", encoded.ids).tobytes()
        found = [new[piece] for piece in distinct]
        if len(new) > REMEMBERED:
            kept.update(old=new, new={})
        return found

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, per_text = _pieces(pc.fill_null(texts, ""))
        coded = pieces.dictionary_encode()
        found = ids_of(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        ids, at = np.frombuffer(b"".join(found), np.uint32), coded.indices.to_numpy()
        counts = sizes[at]
        before = np.concatenate([[0], np.cumsum(counts)])
        ends = np.concatenate([[0], np.cumsum(per_text)])
        return ids[ragged((np.cumsum(sizes) - sizes)[at], counts)], np.diff(before[ends])

    return encode
