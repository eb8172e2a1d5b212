"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) that works on all
rows its predecessor kept.  ``run`` writes each stage's result as Parquet
on shared storage and reads it back for the next one, so a lost executor
never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import language
from cabmeter.llm.decontaminate import contamination
from cabmeter.llm.ngram_join import near_duplicates
from cabmeter.llm.packing import pack_documents
from cabmeter.llm.passages import cut_repeated_passages
from cabmeter.llm.tables import stored
from cabmeter.llm.tokens import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that no learned language explains."""
    return language.identify(docs, language.train(docs)).where(~F.col("rejected")).select("row.*")


def _matching(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` with (or, ``left_anti``, without) their id and text version in ``found``; repeated rows meet once."""
    key = lambda frame: F.struct(F.coalesce(frame["doc_id"], F.lit(-(1 << 63))).alias("id"), frame["doc_id"].isNull().alias("none"))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), key(docs).alias("key"), F.xxhash64(docs["text"]).alias("version"))
    joined = rows.join(found.select(key(found).alias("key"), "version").distinct(), ["key", "version"], how)
    return joined.dropDuplicates(["key", "version"]).select("row.*") if how == "left_semi" else joined.select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return _matching(docs, near_duplicates(docs).where("kept"), "left_semi")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that also start earlier and leave the text around them as it was; documents that were nothing else go."""
    cut = cut_repeated_passages(docs, layout=True).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    values = {"text": text, "n_chars": F.coalesce(F.char_length(text), F.lit(0)).cast("long")}
    return cut.select(*[(values[c] if c in values else F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _matching(docs, contamination(docs, items).where("contaminated"), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of at most 1024 ids."""
    return pack_documents(docs, tokenizer_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
