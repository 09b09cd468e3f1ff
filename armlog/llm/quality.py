"""Text quality scoring by comparing compression ratios under two Zstandard dictionaries.

One dictionary is trained on texts labelled good, the other on texts labelled bad. A text is
compressed with each, in chunks, because a long text would soon act as its own dictionary. The
margin is the number of bytes the good dictionary saves per byte of text. Logistic regression maps
the margin to the probability that the text is good. Short and repetitive texts have margins near
zero regardless of quality, so the model also uses length and compressed size as features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, xxhash64

from armlog.llm.corpus import save, sanitise_text
from armlog.llm.tasks import apply_arrow_udf
from armlog.sources.scratch import scratch_scope

MIN_QUALITY = 0.3

_CHUNK_BYTES = 1024
_DICTIONARY_BYTES = 8192
_COMPRESSION_LEVEL = 1
# Length smoothing: a text this long gets half weight, as frame headers dominate shorter ones.
_SHORT_TEXT_BYTES = 64
_N_FOLDS = 4
_RIDGE_PENALTY = 1e-3
# Per-feature scales. A smaller scale means weaker regularisation, so the margin dominates.
_FEATURE_SCALES = np.array([0.01, 0.2, 0.2, 1.0])

Dictionaries = tuple[bytes, bytes]


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) compression ``dictionaries`` and the logistic regression ``weights``."""

    dictionaries: Dictionaries
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full ``text`` is good, or 0 if it is null or empty."""
        return apply_arrow_udf(
            partial(_score_texts, self), "double", sanitise_text(text)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    sample_chunks: int = 2_000,
) -> QualityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    At most ``sample_rows`` distinct labels are sampled by hash, and each dictionary is trained on
    at most ``sample_chunks`` chunks of their texts. The regression is fitted on out-of-fold
    margins to avoid leakage. Empty texts and other columns are ignored. With no training
    examples, every text scores 0.5.
    """
    with scratch_scope():
        sample = save(_sample_labelled_docs(docs, labels, sample_rows))
        bad_chunks, good_chunks = (
            _sample_chunks(sample, quality, sample_chunks) for quality in (0, 1)
        )
        fold_dicts = [
            (_train_dictionary(bad_chunks, fold), _train_dictionary(good_chunks, fold))
            for fold in range(_N_FOLDS)
        ]
        features = apply_arrow_udf(
            partial(_extract_out_of_fold_features, fold_dicts),
            "array<double>",
            "text",
            "fold",
        )
        examples = sorted(sample.select(features, "quality").collect())
    features = np.array([row[0] for row in examples]).reshape(-1, len(_FEATURE_SCALES))
    weights = _fit_logistic_regression(
        features, np.array([row.quality for row in examples])
    )
    return QualityModel(
        (_train_dictionary(bad_chunks), _train_dictionary(good_chunks)), weights
    )


def _sample_labelled_docs(docs: DataFrame, labels: DataFrame, n_rows: int) -> DataFrame:
    """Sample labelled documents and assign folds so that duplicate texts share a fold.

    Ids are sampled first, so that only the sampled texts are shuffled.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).where(
        "quality IN (0, 1)"
    )
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64("doc_id"), "doc_id", "quality"
    ).limit(n_rows)
    return (
        docs.select("doc_id", sanitise_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.max("text").alias("text"))
        .where(col("text") != "")
        .withColumn("fold", pmod(xxhash64("text"), lit(_N_FOLDS)))
    )


def _sample_chunks(
    sample: DataFrame, quality: int, n_chunks: int
) -> list[tuple[int, bytes]]:
    chunks = apply_arrow_udf(_chunk_texts, "array<binary>", "text")
    chunks_df = sample.where(col("quality") == quality).select(
        "fold", explode(chunks).alias("data")
    )
    sampled_rows = chunks_df.orderBy(xxhash64("data"), "fold").take(n_chunks)
    return [(fold, bytes(data)) for fold, data in sampled_rows]


def _train_dictionary(
    chunks: Sequence[tuple[int, bytes]], held_out_fold: int | None = None
) -> bytes:
    samples = [data for fold, data in chunks if fold != held_out_fold]
    # Training needs more input than the dictionary size. Use small inputs as a raw dictionary.
    if sum(map(len, samples)) <= 2 * _DICTIONARY_BYTES:
        return b"".join(samples)
    options = {"k": 64, "d": 6, "level": _COMPRESSION_LEVEL, "dict_id": 1}
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, **options).as_bytes()


def _split_into_chunks(data: bytes) -> list[bytes]:
    """Split ``data`` into evenly sized chunks of at most ``_CHUNK_BYTES``."""
    n_chunks = math.ceil(len(data) / _CHUNK_BYTES) or 1
    offsets = (len(data) * i // n_chunks for i in range(n_chunks + 1))
    return [data[start:end] for start, end in pairwise(offsets)]


def _to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def _chunk_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(_split_into_chunks, _to_utf8_bytes(texts)), pa.list_(pa.binary())
    )


def _extract_features(dictionaries: Dictionaries, texts: np.ndarray) -> np.ndarray:
    """Return the margin, compression ratio, inverse length and intercept term for each text."""
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(data), write_dict_id=False
        )
        for data in dictionaries
    ]
    compressed_sizes = [
        [sum(map(len, map(compressor.compress, chunks))) for compressor in compressors]
        for chunks in map(_split_into_chunks, texts)
    ]
    bad_sizes, good_sizes = np.array(compressed_sizes).reshape(-1, 2).T
    smoothed_lengths = np.fromiter(map(len, texts), np.float64) + _SHORT_TEXT_BYTES
    raw_features = [
        bad_sizes - good_sizes,
        good_sizes,
        np.full(len(texts), _SHORT_TEXT_BYTES),
        smoothed_lengths,
    ]
    return np.column_stack(raw_features) / smoothed_lengths[:, None]


def _extract_out_of_fold_features(
    dictionaries: Sequence[Dictionaries], texts: pa.Array, folds: pa.Array
) -> pa.Array:
    data = _to_utf8_bytes(texts)
    features = np.empty((len(texts), len(_FEATURE_SCALES)))
    for fold, dict_pair in enumerate(dictionaries):
        in_fold = folds.to_numpy() == fold
        features[in_fold] = _extract_features(dict_pair, data[in_fold])
    return pa.array(features.tolist())


def _score_texts(model: QualityModel, texts: pa.Array) -> pa.Array:
    data = _to_utf8_bytes(texts)
    probs = _sigmoid(_extract_features(model.dictionaries, data) @ model.weights)
    return pa.array(np.where(data == b"", 0.0, probs))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method on scaled features; L2 prevents divergence on separable data."""
    scaled, weights = features / _FEATURE_SCALES, np.zeros(len(_FEATURE_SCALES))

    def loss(candidate: np.ndarray) -> float:
        log_losses = np.logaddexp(0, (1 - 2 * labels) * (scaled @ candidate))
        return log_losses.sum() + _RIDGE_PENALTY * candidate @ candidate / 2

    while True:
        probs = _sigmoid(scaled @ weights)
        hessian = (scaled.T * (probs * (1 - probs))) @ scaled + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, scaled.T @ (labels - probs) - _RIDGE_PENALTY * weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(weights) - loss(next_weights) < 1e-9:
            return weights / _FEATURE_SCALES
        weights = next_weights
