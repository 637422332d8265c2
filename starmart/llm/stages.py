"""Corpus curation stages. Each takes the remaining documents and the folder containing the other tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, jobs
from starmart.llm.decontamination import find_leaked_items
from starmart.llm.line_dedup import remove_similar_lines
from starmart.llm.near_dedup import find_near_duplicates
from starmart.llm.quality import score_quality
from starmart.llm.steps import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    scores = score_quality(docs, jobs.train_quality_model(spark, folder))
    return _exclude_documents(docs, scores.filter(F.col("score") < jobs.MIN_QUALITY))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, update ``n_chars``, and drop documents with no text left."""
    deduplicated = remove_similar_lines(docs, keep_blank=False)
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster, with one row per id."""
    return _exclude_documents(
        docs, find_near_duplicates(docs).filter("NOT kept")
    ).dropDuplicates(["doc_id"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a long verbatim excerpt of one."""
    return _exclude_documents(
        docs, find_leaked_items(docs, jobs.read(spark, folder, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Return each ``doc_id`` with its ``token_ids``, token count and the SHA-256 digest of the decoded text."""
    vocabulary = bpe.load_vocabulary()
    return bpe.decode(bpe.encode(docs, vocabulary), vocabulary).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(text, 256) AS decoded_sha256",
    )


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is non-null and not in ``excluded``."""
    excluded_ids = written(excluded.select("doc_id"))
    return docs.filter("doc_id IS NOT NULL").join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
