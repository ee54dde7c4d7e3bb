"""From raw documents to training tokens, in five stages.

Each stage is a function of (spark, docs, tables_dir) that works on everything the stage
before it kept. The stages keep the columns of the documents table; the last one returns
tokens. ``run`` applies them all and writes each stage's result as Parquet, so a stage is
computed once and a lost executor costs no more than the stage it worked on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm import byte_bpe, decontaminate, jaccard_join, language_id, secrets
from dimhistory.sources import workspace
from dimhistory.sources.tables import read_table


def keep_readable(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents without letters and long ones that resemble no language of the corpus."""
    whole = docs.select(F.struct("*").alias("row"), "text")  # so that no other column can clash
    named = language_id.identify(whole, language_id.fit(docs), into="language")
    return named.where(language_id.is_readable(F.col("language"))).select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return jaccard_join.keep_one_of_each(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    return decontaminate.remove_leaking(docs, read_table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets inside the texts; ``n_chars`` follows the new text."""
    clean = secrets.redact(docs.select(F.struct("*").alias("row"), "text"))
    n_chars = F.when(F.col("text").eqNullSafe(F.col("row.text")), F.col("row.n_chars")).otherwise(F.char_length("text"))
    new = {"text": F.col("text"), "n_chars": n_chars.cast("long")}
    return clean.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    ranks_path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    coded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks_path), ranks_path)
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("is_exact"))


STAGES = [
    ("language", keep_readable),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder; returns the tokens."""
    docs, base = read_table(spark, tables_dir, "documents"), workspace.new_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
