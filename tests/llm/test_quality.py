"""Tests for the compression-based quality classifier: accuracy, calibration and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from armlog.llm.quality import fit_quality_model
from armlog.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_corpus_df,
    prose,
)


def junk(n_words, seed):
    """Generate deliberately corrupted words to use as low-quality text."""
    return [f"{word.upper()}$$#" for word in prose(n_words, seed)]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def collect_scores(spark, model, texts):
    scored_df = create_corpus_df(spark, texts).select("doc_id", model.score())
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_corpus_df(
        spark, [(prose if n % 2 else junk)(200, n) for n in range(80)] + [None, ""]
    )
    edge_case_labels = [
        (1, 1),
        (None, 0),
        (3, None),
        (5, 7),
        (80, 1),
        (81, 1),
        (999, 0),
    ]
    labels_df = create_labels_df(
        spark, [(n, n % 2) for n in range(80)] + edge_case_labels
    )
    conflicting_columns = {"quality": lit(0), "fold": lit("x")}
    return fit_quality_model(
        docs_df.union(docs_df).withColumns(conflicting_columns),
        labels_df,
        sample_rows=60,
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    labels = read_column_by_id(f"{data_dir}/sf0.1", "labels", "quality")
    rows = quality_scores(spark, f"{data_dir}/sf0.1").collect()
    assert len(rows) == 10_000
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.97
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out]) < 0.02


def test_score_reflects_full_text_not_just_prefix(spark, model):
    clean_prefix_text = prose(500, "a") + junk(200_000, "b")
    junk_prefix_text = junk(500, "c") + prose(50_000, "d")
    mostly_junk_score, mostly_clean_score = collect_scores(
        spark, model, [clean_prefix_text, junk_prefix_text]
    )
    assert mostly_junk_score < 0.1 and mostly_clean_score > 0.9


def test_edge_case_texts_get_valid_scores(spark, model):
    scores = collect_scores(spark, model, EDGE_CASE_TEXTS)
    assert scores[:2] == [0, 0] and all(0 <= score <= 1 for score in scores)
    assert collect_scores(spark, model, []) == []


def test_model_follows_label_prior_with_too_few_labels(spark):
    docs_df = create_corpus_df(spark, [prose(30, 1), "a" * 40_000])
    unlabelled_model = fit_quality_model(docs_df, create_labels_df(spark, []))
    assert collect_scores(spark, unlabelled_model, ["some text"]) == [
        pytest.approx(0.5)
    ]
    positive_only_model = fit_quality_model(
        docs_df, create_labels_df(spark, [(0, 1), (1, 1)])
    )
    assert collect_scores(spark, positive_only_model, [prose(30, 2)])[0] > 0.5
