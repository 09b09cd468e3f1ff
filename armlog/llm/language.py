"""Language identification using multinomial naive Bayes over hashed character n-grams.

Features are lowercased n-grams of 1 to ``NGRAM_ORDER`` characters, taken from runs of letters with
boundary markers. Training counts them across all labelled texts and shuffles only the counts. The
weight matrices (2 MB per language) are broadcast. Each batch is scored with two sparse matrix
products: n-grams to distinct words, then words to texts.
"""

from dataclasses import dataclass
from functools import partial
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct, when

from armlog.llm.corpus import sanitise_text
from armlog.llm.ragged import Ragged
from armlog.llm.tasks import apply_arrow_udf, map_batches, to_struct_array
from armlog.llm.words import code_points, map_characters, split_words

UNDETERMINED = "und"
NGRAM_ORDER = 4

_PREDICTION_SCHEMA = "struct<lang: string, score: double, familiarity: double>"
_FEATURE_BITS = 18
_N_FEATURES = 2**_FEATURE_BITS
# Feature index for character sequences that are not valid n-grams. Never counted, so its weight is 0.
_NULL_FEATURE = 0
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Fraction of a language's n-grams modelled as uniform noise. Unlike additive smoothing, this gives
# an unseen n-gram the same penalty regardless of corpus size.
_NOISE = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the sorted ``languages``, each with a log prior and rows of feature weights."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    familiarities: np.ndarray

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct with the most likely ``lang`` of the full text and its posterior ``score``.

        The posterior is only relative to the trained languages, so ``familiarity`` also reports the
        log-likelihood per n-gram under ``lang``, scaled from 0 (no better than chance) to 1 (on par
        with the training data). It is not very informative for texts in the training set. Ties are
        broken by language sort order. Returns ``UNDETERMINED`` with both metrics set to 0 if the
        text is null or has no letters, or if the model has no languages.
        """
        undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(0.0)).cast(
            _PREDICTION_SCHEMA
        )
        if not self.languages:
            return undetermined
        text = sanitise_text(text)
        predict_batch = partial(
            _predict, SparkSession.active().sparkContext.broadcast(self)
        )
        prediction = apply_arrow_udf(predict_batch, _PREDICTION_SCHEMA, text)
        return when(text.rlike(r"\p{L}"), prediction).otherwise(undetermined)


def fit_language_model(
    docs: DataFrame, smoothing: float = 0.1, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on all rows with non-null ``text`` and ``lang``, including duplicates.

    ``smoothing`` is added to every count. To bound the model size, raises ``ValueError`` if there
    are more than ``max_languages`` distinct labels.
    """
    labelled_docs = docs.select("text", "lang").dropna()
    doc_counts = dict(labelled_docs.groupBy("lang").count().take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    languages = tuple(sorted(doc_counts))
    if not languages:
        return LanguageModel(
            (), np.empty(0), *np.empty((2, 0, _N_FEATURES), np.float32)
        )

    language_index = array_position(lit(list(languages)), col("lang")) - 1
    indexed_docs = labelled_docs.select(
        sanitise_text().alias("text"), language_index.alias("language")
    )
    partial_counts = map_batches(indexed_docs, _count_features, "cell long, n double")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), _N_FEATURES))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    # Ignore n-grams unseen in every language; smoothing them would favour the one with least data.
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_seen] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )
    return LanguageModel(
        languages, log_priors, log_probabilities, _compute_familiarity_weights(counts)
    )


def _compute_familiarity_weights(counts: np.ndarray) -> np.ndarray:
    """Return each feature's log-likelihood ratio against chance, normalised by the language mean."""
    weights = np.zeros(counts.shape, np.float32)
    for language in np.flatnonzero(counts.any(axis=1)):
        probabilities = counts[language] / counts[language].sum()
        log_ratios = np.log((1 - _NOISE) * probabilities * _N_FEATURES + _NOISE)
        weights[language] = log_ratios / (probabilities @ log_ratios)
    weights[:, _NULL_FEATURE] = 0
    return weights


def _extract_ngram_features(vocabulary: pa.Array) -> Ragged:
    """Build the sparse word-by-feature matrix, with one feature index per n-gram of each word."""
    words = vocabulary.to_numpy(zero_copy_only=False)
    codepoints = code_points(b" ".join([b"", *words, b" " * (NGRAM_ORDER - 1)]))
    letters = map_characters(codepoints, _fold_case, np.uint32)
    n_starts = len(codepoints) - NGRAM_ORDER
    shifted = [letters[shift : shift + n_starts] for shift in range(NGRAM_ORDER)]

    feature_indices = np.empty((n_starts, NGRAM_ORDER), np.uint32)
    hashes = np.zeros(n_starts, np.uint32)
    is_within_word = np.ones(n_starts, bool)
    for position, letter in enumerate(shifted):
        hashes = ((hashes ^ (hashes >> 15)) + letter + 1) * _HASH_MULTIPLIER
        if position >= 2:
            is_within_word &= shifted[position - 1] > 0
        is_ngram = is_within_word & ((shifted[0] | shifted[min(position, 1)]) > 0)
        feature_indices[:, position] = (hashes >> (32 - _FEATURE_BITS)) * is_ngram
    return Ragged(
        feature_indices.ravel(),
        NGRAM_ORDER * np.flatnonzero(codepoints[: n_starts + 1] == ord(" ")),
    )


def _fold_case(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for other characters."""
    return ord(character.lower()[0]) if category(character)[0] in "LM" else 0


def _count_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    languages = batch["language"].to_numpy()
    flat_indices = []
    counts = []
    for language in np.unique(languages):
        words, vocabulary = split_words(batch["text"].filter(languages == language))
        features = _extract_ngram_features(vocabulary)
        frequencies = np.repeat(np.bincount(words.values), features.lengths)
        totals = np.bincount(features.values, frequencies, _N_FEATURES).astype(
            np.float64
        )
        totals[_NULL_FEATURE] = 0
        flat_indices.append(language * _N_FEATURES + np.flatnonzero(totals))
        counts.append(totals[totals > 0])
    return pa.record_batch(
        {"cell": np.concatenate(flat_indices), "n": np.concatenate(counts)}
    )


def _predict(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model: LanguageModel = shared.value
    words, vocabulary = split_words(texts)
    features = _extract_ngram_features(vocabulary)
    log_likelihoods = np.column_stack(
        [words.dot(features.dot(row)) for row in model.log_probabilities]
    )
    # Every n-gram order covers the same letters, so scale down to avoid overconfident posteriors.
    log_posteriors = model.log_priors + log_likelihoods / NGRAM_ORDER
    odds = np.exp(log_posteriors - log_posteriors.max(axis=1, keepdims=True))
    predicted_indices = log_posteriors.argmax(axis=1)
    familiarity_sums = np.zeros(len(texts))
    for index in np.unique(predicted_indices):
        familiarity_sums += (predicted_indices == index) * words.dot(
            features.dot(model.familiarities[index])
        )
    ngram_counts = words.dot(
        features.dot((np.arange(_N_FEATURES) != _NULL_FEATURE).astype(np.float32))
    )
    familiarity = np.clip(familiarity_sums / np.maximum(ngram_counts, 1), 0, 1)
    predicted_languages = pa.array(model.languages).take(predicted_indices)
    return to_struct_array(
        lang=predicted_languages, score=1 / odds.sum(axis=1), familiarity=familiarity
    )
