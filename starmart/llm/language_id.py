"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over hashed byte n-grams, giving every word a likelihood per language.
Expectation-maximisation (EM) estimates the proportion of a document's words in each language. Languages are then
selected greedily, in descending order of proportion, while they improve the penalised likelihood.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import (
    split_into_blocks,
    extend_hash,
    map_blocks,
    sequence_indices,
    run_starts,
    split_words,
    prepare_texts,
)

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_FEATURE_BITS = 16
_SMOOTHING = 0.01
_EM_STEPS = 10
# Floor on a word's likelihood relative to its most likely language, which limits the influence of outlier words.
_MIN_LIKELIHOOD = 1e-4
# Maximum number of (word, language) likelihoods held in memory at once, unless a single document exceeds it.
_CELLS_PER_BATCH = 1 << 21


class LanguageModel(NamedTuple):
    """Log-probabilities of the n-gram features, with one 256 KB row per entry in ``languages``."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_languages(labelled_docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model on n-gram counts from rows with non-null ``text`` and ``lang``, ignoring texts without letters."""
    train_df = labelled_docs.select("lang", "text").dropna()
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang")
        .dropna()
        .distinct()
        .take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    partial_counts = train_df.mapInArrow(
        lambda batches: _count_features(batches, languages),
        "lang int, feature int, n double",
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), 1 << _FEATURE_BITS))
    counts[totals["lang"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()

    observed_langs = np.flatnonzero(counts.any(axis=1))
    probabilities = counts[observed_langs] / counts[observed_langs].sum(
        axis=1, keepdims=True
    )
    smoothed = (1 - _SMOOTHING) * probabilities + _SMOOTHING / counts.shape[1]
    return LanguageModel(
        [languages[i] for i in observed_langs], np.log(smoothed).astype(np.float32)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Predict the dominant language (``lang_pred``), its proportion (``score``) and all ``proportions`` per ``doc_id``.

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the word count.
    Ties are broken by language sort order. Texts that are null or have no letters get ``und``, a score of 0 and
    empty proportions, as do all texts if the model has no languages.
    """

    def predict_block(block: pa.RecordBatch) -> list:
        mixtures = [
            sorted(
                ((model.languages[i], weights[i]) for i in np.flatnonzero(weights)),
                key=lambda entry: -entry[1],
            )
            for weights in _estimate_proportions(block["text"], model, penalty)
        ]
        languages, scores = zip(
            *(mixture[0] if mixture else (UNDETERMINED, 0.0) for mixture in mixtures)
        )
        return [block["doc_id"], languages, scores, mixtures]

    schema = (
        "doc_id long, lang_pred string, score double, proportions map<string, double>"
    )
    return map_blocks(prepare_texts(docs), predict_block, schema)


def _count_features(
    batches: Iterable[pa.RecordBatch], languages: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _FEATURE_BITS))
    for block in split_into_blocks(batches):
        for language in block["lang"].unique():
            words = split_words(block["text"].filter(pc.equal(block["lang"], language)))
            word_counts = np.bincount(words.codes)
            for word_ids, feature_ids in _extract_ngram_features(words.vocabulary):
                counts[language.as_py()] += np.bincount(
                    feature_ids, word_counts[word_ids], 1 << _FEATURE_BITS
                )
    for language, row in counts.items():
        seen = np.flatnonzero(row).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": np.full_like(seen, languages.index(language)),
                "feature": seen,
                "n": row[seen],
            }
        )


def _extract_ngram_features(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word ids, feature ids) per n-gram order from lowercased letters, skipping words without letters."""
    padded = pc.binary_join_element_wise("", pc.utf8_lower(vocabulary), "", " ")
    letters = pc.replace_substring_regex(padded, r"[^\pL\pM ]+ ?", " ")
    letters = pc.if_else(pc.match_substring_regex(vocabulary, r"\pL"), letters, "")
    word_ids = sequence_indices(pc.binary_length(letters).to_numpy())
    data = np.frombuffer(letters.buffers()[2] or b"", np.uint8, len(word_ids))
    hashes = np.ones(len(data), np.uint64)
    for offset in range(min(_MAX_NGRAM_ORDER, len(data))):
        hashes = extend_hash(hashes[: len(data) - offset] + data[offset:], np.uint64(0))
        same_word = word_ids[: len(hashes)] == word_ids[offset:]
        yield word_ids[offset:][same_word], (
            hashes[same_word] >> np.uint64(64 - _FEATURE_BITS)
        ).view(np.int64)


def _estimate_proportions(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> np.ndarray:
    """Estimate each text's language proportions. Texts without letters get all zeros."""
    words = split_words(texts)
    if len(texts) > 1 and len(words.codes) * len(model.languages) > _CELLS_PER_BATCH:
        halves = texts[: len(texts) // 2], texts[len(texts) // 2 :]
        return np.concatenate(
            [_estimate_proportions(half, model, penalty) for half in halves]
        )

    scores = np.zeros((len(model.languages), len(words.vocabulary)), np.float32)
    has_letter = np.zeros(len(words.vocabulary), bool)
    for word_ids, feature_ids in _extract_ngram_features(words.vocabulary):
        has_letter[word_ids] = True
        for lang_scores, log_probabilities in zip(scores, model.log_probabilities):
            lang_scores += (
                np.bincount(word_ids, log_probabilities[feature_ids], len(lang_scores))
                / _MAX_NGRAM_ORDER
            )

    proportions = np.zeros((len(texts), len(model.languages)))
    word_mask = has_letter[words.codes]
    if model.languages and word_mask.any():
        likelihoods = np.maximum(np.exp(scores - scores.max(axis=0)), _MIN_LIKELIHOOD)
        text_idx = sequence_indices(words.lengths)[word_mask]
        nonempty = text_idx[run_starts(text_idx)]
        lengths = np.bincount(text_idx)[nonempty]
        proportions[nonempty] = _select_mixtures(
            likelihoods.take(words.codes[word_mask], axis=1), lengths, penalty
        ).T
    return proportions


def _select_mixtures(
    likelihoods: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily select each text's languages and return mixture weights of shape (languages, texts).

    ``likelihoods`` has shape (languages, words), and ``lengths`` holds the word count of each text.
    """
    num_languages = len(likelihoods)
    text_idx = np.arange(len(lengths))
    monolingual_loglik = np.add.reduceat(
        np.log(likelihoods), np.cumsum(lengths) - lengths, axis=1, dtype=np.float64
    )
    best_weights = np.zeros((num_languages, len(text_idx)))
    best_loglik = monolingual_loglik.max(axis=0)
    best_weights[monolingual_loglik.argmax(axis=0), text_idx] = 1
    unrestricted_weights, _ = _expectation_maximisation(
        likelihoods, lengths, np.ones_like(best_weights)
    )
    ranks = np.argsort(
        np.argsort(-unrestricted_weights - best_weights, axis=0, kind="stable"), axis=0
    )

    for mixture_size in range(2, num_languages + 1):
        weights, loglik = _expectation_maximisation(
            likelihoods, lengths, ranks[:, text_idx] < mixture_size
        )
        improved = loglik - best_loglik > penalty * np.log1p(lengths)
        likelihoods = likelihoods.compress(np.repeat(improved, lengths), axis=1)
        text_idx = text_idx[improved]
        lengths = lengths[improved]
        best_loglik = loglik[improved]
        best_weights[:, text_idx] = weights[:, improved]
        if not len(text_idx):
            break
    return best_weights / best_weights.sum(axis=0)


def _expectation_maximisation(
    likelihoods: np.ndarray, lengths: np.ndarray, language_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the languages in ``language_mask`` and return each text's mixture weights and log-likelihood."""
    offsets = np.cumsum(lengths) - lengths
    weights = (language_mask / language_mask.sum(axis=0)).astype(np.float32)
    for _ in range(_EM_STEPS):
        responsibilities = np.repeat(weights, lengths, axis=1) * likelihoods
        evidence = responsibilities.sum(axis=0)
        responsibilities /= evidence
        weights = np.add.reduceat(responsibilities, offsets, axis=1) / lengths.astype(
            np.float32
        )
    return weights, np.add.reduceat(np.log(evidence), offsets, dtype=np.float64)
