"""Document quality scoring with a conditional random field (CRF) that labels each line as good or bad."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.crf import LinearChainCRF, fit_chain_model
from starmart.llm.line_features import extract_line_features
from starmart.llm.steps import working_tables
from starmart.llm.texts import list_column, map_blocks, prepare_texts

# Number of lines per training sequence. Sequences cross document boundaries so that the CRF also sees label
# changes, which never occur within a document because all its lines inherit the same label.
_CHAIN_LINES = 64


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    most_lines: int = 60_000,
) -> LinearChainCRF:
    """Train the CRF on ``labels``, which has ``doc_id`` and ``quality`` (1 good, 0 bad).

    Lines inherit their document's label. The model is fitted on a deterministic sample of whole documents, capped at
    ``max_documents`` documents and ``most_lines`` total lines. Null labels are ignored, and the lowest label is used
    when an id has several. With no labelled lines, the model assigns every line a probability of 0.5.
    """
    valid = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("good"))
    )
    matched_labels = valid.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)

    def featurize(block: pa.RecordBatch) -> list:
        lines = extract_line_features(block["text"])
        features = np.concatenate(list(lines.features()), dtype=np.float32)
        doc_features = list_column(features.ravel(), lines.per_text * features.shape[1])
        return [block["draw"], block["good"], lines.per_text, doc_features]

    sample = (
        prepare_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(F.xxhash64("doc_id").alias("draw"), "good")
        .agg(F.max("text").alias("text"))
        .filter(F.regexp_count("text", F.lit("\n")) < most_lines)
    )
    schema = "draw long, good int, lines long, features array<float>"
    with working_tables(docs.sparkSession) as store:
        featurized = store(map_blocks(sample, featurize, schema))
        rows = _limit_total_lines(featurized, most_lines).toArrow().sort_by("draw")

    n_features = next(extract_line_features(pa.array([""])).features()).shape[1]
    features = (
        pc.list_flatten(rows["features"])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, n_features)
    )
    line_labels = np.repeat(rows["good"].to_numpy(), rows["lines"].to_numpy())
    return fit_chain_model(
        features, line_labels, np.bincount(np.arange(len(line_labels)) // _CHAIN_LINES)
    )


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each ``doc_id`` with its ``score``, the expected fraction of its characters that are in good lines.

    ``n_lines`` counts the non-blank lines, and ``bad_lines`` lists those more likely bad than good, by zero-based
    index among all lines. A null or blank text has no good lines and scores 0.
    """

    def score_block(block: pa.RecordBatch) -> list:
        lines = extract_line_features(block["text"])
        p_good = model.marginals(lines.features(), lines.per_text)
        doc_indices = lines.text
        char_counts = np.maximum(
            np.bincount(doc_indices, lines.characters, len(block)), 1
        )
        scores = (
            np.bincount(doc_indices, p_good * lines.characters, len(block))
            / char_counts
        )
        bad = p_good < 0.5
        bad_lines = list_column(
            lines.number[bad].astype(np.int32),
            np.bincount(doc_indices[bad], minlength=len(block)),
        )
        return [block["doc_id"], scores, lines.per_text, bad_lines]

    return map_blocks(
        prepare_texts(docs),
        score_block,
        "doc_id long, score double, n_lines long, bad_lines array<int>",
    )


def _limit_total_lines(sample: DataFrame, most_lines: int) -> DataFrame:
    """Keep documents in ``draw`` order while the cumulative line count is at most ``most_lines``."""
    running_totals = sample.select(
        "draw", F.sum("lines").over(Window.orderBy("draw")).alias("so_far")
    )
    cutoff = (
        running_totals.filter(F.col("so_far") <= most_lines)
        .agg(F.max("draw"))
        .first()[0]
    )
    return sample.filter(F.col("draw") <= cutoff)
