"""The operators applied to the tables of a folder."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import language, toxicity
from cabmeter.llm.chat import format_conversations, loss_text, parse, unescaped
from cabmeter.llm.decontaminate import contamination
from cabmeter.llm.lexical import search
from cabmeter.llm.ngram_join import near_duplicates
from cabmeter.llm.packing import pack_documents
from cabmeter.llm.passages import cut_repeated_passages
from cabmeter.llm.periodic import periodic_runs
from cabmeter.llm.quality import judged
from cabmeter.llm.sharding import interleave
from cabmeter.llm.token_files import read_token_files, write_token_files
from cabmeter.llm.tokens import tokenizer_file
from cabmeter.llm.vectors import near_duplicate_vectors
from cabmeter.session import new_work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(spark: SparkSession):
    return tokenizer_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and describe each document as read back from them."""
    path = new_work_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), path, _tokenizer(spark))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 40 shards with the same mixture of sources and as many rows each."""
    docs = table(spark, tables_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    slim = docs.select("doc_id", "source", size.alias("size"), F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return interleave(slim, 40).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 ids."""
    packed = pack_documents(table(spark, tables_dir, "documents"), _tokenizer(spark))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that also start earlier in the corpus."""
    cut = cut_repeated_passages(table(spark, tables_dir, "documents"))
    return cut.select("rest.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity by a model of the labelled ones outside the held-out fifth."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    field = toxicity.train(docs.where(~language.held_out("doc_id")), labels.where(~language.held_out("doc_id")))
    scored = toxicity.score(docs, field, keep=["doc_id"]).select("row.doc_id", "score", "spans")
    return scored.select("doc_id", language.held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all documents by models of those outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    models = language.train(docs.where(~language.held_out("doc_id")))
    named = language.identify(docs, models, keep=["doc_id"]).select("row.doc_id", "lang_pred", "score", "rejected")
    return named.select("doc_id", language.held_out("doc_id").alias("held_out"), "lang_pred", "score", "rejected")


def _read_back(frames):
    """Digests of formatted conversations: turns from the text, learned text from the token mask."""
    for frame in frames:
        rows = []
        for row in frame.itertuples(index=False):
            turns = parse(row.formatted)
            learned = unescaped(loss_text(row.formatted, row.begins, row.ends, row.loss))
            whole = "".join(f"{role}\n{text}\n" for role, text in turns)
            rows.append((row.conv_id, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(row.formatted)))
        yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]).astype({"conv_id": "Int64"})


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training and describe each as read back from the output."""
    formatted = format_conversations(turns, _tokenizer(turns.sparkSession)).drop("ids")
    return formatted.mapInPandas(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all vectors with a cosine of 0.95 or more."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share three quarters of their 5-word n-grams."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find benchmark text in all documents."""
    found = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def periodic_documents(docs: DataFrame) -> DataFrame:
    """Describe the periodic runs of all documents and what is left without their repeats."""
    found = periodic_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    best = F.col("strongest")
    return found.select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by the quality rules."""
    found = judged(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")
