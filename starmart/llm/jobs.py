"""Jobs that run each corpus operator on a folder with ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe
from starmart.llm.crf import LinearChainCRF
from starmart.llm.decontamination import flag_contaminated
from starmart.llm.embedding_dedup import find_similar_vectors
from starmart.llm.language_id import fit_languages, identify_languages
from starmart.llm.line_dedup import deduplicate_lines
from starmart.llm.near_dedup import find_near_duplicates
from starmart.llm.ngram_scores import score_documents
from starmart.llm.passage_dedup import deduplicate_passages
from starmart.llm.quality import fit_quality, score_quality
from starmart.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, find_secrets
from starmart.sources.extracts import table_path

MIN_QUALITY = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% holdout set, which is excluded from all training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(spark: SparkSession, folder: str) -> LinearChainCRF:
    return fit_quality(
        read(spark, folder, "documents"),
        read(spark, folder, "labels").filter(~is_held_out()),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return deduplicate_lines(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each group."""
    return find_near_duplicates(read(spark, folder, "documents"), threshold=0.85)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's match count per known secret pattern, a digest of those matches' spans, and all spans.

    The span of an assignment runs from its keyword to the end of its value.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read(spark, folder, "documents"), whole_matches=True).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != RANDOM_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's languages using a model trained on the documents outside the holdout set."""
    docs = read(spark, folder, "documents")
    predictions = identify_languages(docs, fit_languages(docs.filter(~is_held_out())))
    proportions_json = F.to_json("proportions").alias("proportions")
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        proportions_json,
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.load_vocabulary()
    return bpe.decode(
        bpe.encode(read(spark, folder, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings within each label at a cosine threshold of 0.93, with link counts and a keep flag."""
    return find_similar_vectors(read(spark, folder, "embeddings"), threshold=0.93)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's trigram score and perplexity from leave-one-out counts."""
    return score_documents(read(spark, folder, "documents"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return deduplicate_passages(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using a model trained on the labels outside the holdout set."""
    scores = score_quality(
        read(spark, folder, "documents"), train_quality_model(spark, folder)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    return flag_contaminated(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
