"""Cleaning and encoding of a document table, stage by stage.

Each stage works on all documents that the one before it kept and is stored
before the next one begins, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import byte_bpe, decontamination, line_dedup, near_duplicates, toxicity
from chartlake.llm.jobs import TOXIC_FROM
from chartlake.session import apply_conf, ensure_work_dir, materialize


def _with_row(docs: DataFrame) -> DataFrame:
    """Id and text, and the whole row in one column that no operator replaces."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("__row"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as toxic go.  All labels are used for learning."""
    apply_conf(spark)
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_toxicity(_with_row(docs), model).where(F.col("score") < TOXIC_FROM).select("__row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that an earlier document holds go; ``n_chars`` follows the text.

    All documents stay, also those with no line left."""
    apply_conf(spark)
    row = F.col("__row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return line_dedup.drop_shared_lines(_with_row(docs)).select(row.alias("__row")).select("__row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays.

    Groups share at least 80 % of their runs of five words.  Rows without an id
    stay; of rows that share an id, all stay or all go."""
    apply_conf(spark)
    groups = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark question go; rows without an id stay."""
    apply_conf(spark)
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def _rank_file() -> str:
    """The 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with a digest of the text that they decode to."""
    apply_conf(spark)
    ranks = byte_bpe.read_ranks(_rank_file())
    return byte_bpe.encode(docs, ranks).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(byte_bpe.decoder(ranks)("ids"), 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``.

    It fails at once if the rank file cannot be found."""
    byte_bpe.read_ranks(_rank_file())
    ensure_work_dir(spark, create=True)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
