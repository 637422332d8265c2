"""Detect negative reviews from their text. The vocabulary is learned from the reviews, so any language is supported.

The model is naive Bayes, trained from term counts in a single pass. Its vocabulary stays in a DataFrame that is joined
to the texts being scored instead of being collected to the driver.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.operators.joins import lookup_join
from starmart.runtime import materialize_to_parquet

# Smoothing strength: at this many reviews, a term's negative rate has the same weight as the overall negative rate.
PRIOR_REVIEWS = 20

# A term is a character of a script that is written without spaces, a symbol such as an emoji, or a word.
_TERM_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{So}]|[\pL\pM\pN]+"


def predict_negative_review_risk(
    stg_order_reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on comments made before ``cutoff`` and predict ``negative_probability`` (score 1 or 2) for later ones.

    If the training data lacks either class, the probability is a constant given by Laplace's rule of succession.
    """
    comments = stg_order_reviews.filter("review_comment_message IS NOT NULL").select(
        "review_id",
        "order_id",
        F.expr("review_score <= 2 AS is_negative"),
        (F.col("review_creation_ts") < timestamp_ntz_literal(cutoff)).alias("is_past"),
        F.lower(
            F.concat_ws(" ", "review_comment_title", "review_comment_message")
        ).alias("text"),
    )
    training = comments.filter("is_past")
    scoring = comments.filter("NOT is_past")
    review_count, negative_count = training.agg(
        F.count("*"), F.count_if("is_negative")
    ).first()
    negative_prior = (negative_count + 1) / (review_count + 2)

    probability = F.lit(negative_prior)
    if 0 < negative_count < review_count:
        scoring = _with_summed_term_weights(
            scoring, materialize_to_parquet(_fit_term_weights(training, negative_prior))
        )
        probability = 1 / (1 + F.exp(-_log_odds(negative_prior) - F.col("evidence")))
    return scoring.select(
        "review_id",
        "order_id",
        "is_negative",
        probability.alias("negative_probability"),
    )


def _fit_term_weights(training: DataFrame, negative_prior: float) -> DataFrame:
    """Compute the contribution of each ``term`` to the log odds that a review is negative."""
    smoothed_negatives = F.count_if("is_negative") + PRIOR_REVIEWS * negative_prior
    smoothed_positives = F.count_if(~F.col("is_negative")) + PRIOR_REVIEWS * (
        1 - negative_prior
    )
    weight = F.log(smoothed_negatives / smoothed_positives) - _log_odds(negative_prior)
    return (
        training.select("is_negative", _distinct_terms())
        .groupBy("term")
        .agg(weight.alias("evidence"))
    )


def _with_summed_term_weights(
    comments: DataFrame, term_weights: DataFrame
) -> DataFrame:
    """Add ``evidence``, the summed weight of each text's known terms. Duplicate texts are scored only once."""
    keyed = comments.withColumn("text_key", F.unhex(F.sha2("text", 256)))
    terms = (
        keyed.select("text_key", "text")
        .distinct()
        .select("text_key", _distinct_terms())
    )
    scores = (
        lookup_join(terms, term_weights, "term", "inner")
        .groupBy("text_key")
        .agg(F.sum("evidence").alias("evidence"))
    )
    return lookup_join(keyed, scores, "text_key").fillna(0.0, "evidence")


def _distinct_terms() -> Column:
    """Explode a text into its distinct terms, so that one long comment does not outweigh many short ones."""
    return F.explode(
        F.array_distinct(F.regexp_extract_all("text", F.lit(_TERM_PATTERN), 0))
    ).alias("term")


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
