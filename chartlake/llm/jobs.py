"""Corpus jobs over stored tables; each takes (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import byte_bpe, decontamination, licenses, line_dedup, near_duplicates, sharding, substring_dedup, token_alignment, toxicity, vector_search
from chartlake.session import apply_conf, ensure_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_conf(spark)
    ensure_work_dir(spark, create=True)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=2)


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after dropping those that another document holds too,
    with a digest of each text that is left."""
    return line_dedup.drop_shared_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE token ids and of the text
    decoded from them.  The rank file defaults to the 50k one in TOKENIZER_DIR."""
    ranks = byte_bpe.read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(_table(spark, folder, "documents"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(byte_bpe.packed_ids("ids"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoder(ranks)("ids"), 256).alias("decoded_sha256"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words before and after removing passages that an earlier document holds,
    with a digest of each text that is left."""
    return substring_dedup.drop_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shards of nearly equal bytes, cut by language and length.  A change of
    the number of shards moves documents anywhere, so no grown shard is given."""
    placed = sharding.kd_shards(_table(spark, folder, "documents"), shards, ["lang", "n_chars"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


#: Score from which a document counts as toxic.
TOXIC_FROM = 0.7


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the
    rest (``held_out``) is for measuring."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "nearest")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, with the share found."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest product for every twentieth vector id;
    components count in whole 64ths."""
    vectors = _table(spark, folder, "embeddings").withColumn("values", vector_search.whole_components("embedding", 64))
    return vector_search.nearest_by_product(vectors, F.col("vec_id") % 20 == 0, 20)


def aligned_tokenizers(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Two tokenizers aligned over every document, with a digest of the aligned
    groups.  The files default to two in the folder that TOKENIZER_DIR names."""
    own = os.environ.get("TOKENIZER_DIR", "")
    files = token_alignment.read_tokenizers(byte_level or os.path.join(own, "byte_bpe_50k.json"), pieces or os.path.join(own, "piece_bpe_32k.model"))
    return token_alignment.align_tokenizers(_table(spark, folder, "documents"), files, groups=lambda text: F.sha2(text, 256)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
