"""Tests for naive Bayes language identification: accuracy, reference parity and edge cases."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from armlog.llm.language import NGRAM_ORDER, fit_language_model
from armlog.llm.queries import predicted_languages
from tests.llm.support import read_column_by_id, create_corpus_df

EXAMPLES = [
    ("The cat sat on the mat, and that was that.", "en"),
    ("Where there is a will there is a way", "en"),
    ("Über den Wolken muss die Freiheit wohl grenzenlos sein", "de"),
    ("Съешь ещё этих мягких булок", "ru"),
]


def create_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


def collect_predictions(spark, model, texts):
    rows = create_corpus_df(spark, texts).select("doc_id", model.predict()).collect()
    return [row[1][:2] for row in sorted(rows)]


def count_ngrams(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    sizes = range(1, NGRAM_ORDER + 1)
    ngrams = (
        word[i : i + n]
        for word in padded_words
        for n in sizes
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram.strip())


@pytest.fixture(scope="module")
def model(spark):
    train_df = create_labelled_df(
        spark, [*EXAMPLES, (None, "fr"), ("sans langue", None)]
    )
    return fit_language_model(
        train_df.withColumns({"language": lit(9), "count": lit("x")})
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    languages = read_column_by_id(f"{data_dir}/sf0.01", "documents", "lang")
    rows = predicted_languages(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == len(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_posteriors_match_unhashed_reference(spark, model):
    doc_counts = Counter(lang for _, lang in EXAMPLES)
    ngram_counts = {
        label: count_ngrams(" ".join(t for t, lang in EXAMPLES if lang == label))
        for label in doc_counts
    }
    vocabulary = set().union(*ngram_counts.values())

    def reference_predict(text):
        scores = {}
        for label, counts in ngram_counts.items():
            likelihoods = [
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary))
                for ngram in count_ngrams(text).elements()
                if ngram in vocabulary
            ]
            scores[label] = doc_counts[label] * math.prod(likelihoods) ** (
                1 / NGRAM_ORDER
            )
        return max(scores, key=scores.get), pytest.approx(
            max(scores.values()) / sum(scores.values()), 1e-4
        )

    texts = ["ÜBER", "wo-ist 2", "ещё a", "s", "die way", "語"]
    assert collect_predictions(spark, model, texts) == list(
        map(reference_predict, texts)
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        collect_predictions(spark, model, [None, "", " \n", "12 ?! 😀", "\u0301"])
        == [("und", 0)] * 5
    )
    assert collect_predictions(spark, model, []) == []


def test_unseen_script_has_low_familiarity(spark, model):
    result_df = create_corpus_df(spark, ["the cat", "日本語の文章"]).select(
        "doc_id", model.predict()["familiarity"]
    )
    assert sorted(result_df.collect()) == [(0, 1), (1, pytest.approx(0, abs=0.1))]


def test_prediction_uses_full_text(spark, model):
    assert collect_predictions(
        spark, model, ["the cat " * 2000 + "die Wolken " * 200_000]
    ) == [("de", 1)]


def test_handles_ties_empty_training_data_and_too_many_languages(spark):
    tied_model = fit_language_model(
        create_labelled_df(spark, [("same", "b"), ("same", "a")])
    )
    assert collect_predictions(spark, tied_model, ["same"]) == [("a", 0.5)]
    empty_vocab_model = fit_language_model(
        create_labelled_df(spark, [("", "a"), ("12", "a")])
    )
    assert collect_predictions(spark, empty_vocab_model, ["text"]) == [("a", 1)]
    assert collect_predictions(
        spark, fit_language_model(create_labelled_df(spark, [])), ["text"]
    ) == [("und", 0)]
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(create_labelled_df(spark, EXAMPLES), max_languages=2)
