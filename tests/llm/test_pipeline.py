"""Tests for the corpus pipeline stages on synthetic documents, edge cases and empty input."""

import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from armlog.llm.corpus import save
from armlog.llm.stages import keep_known_languages
from armlog.sources.files import entries
from armlog.sources.scratch import get_shared_dir
from armlog.sources.tables import read_table
from tests.llm.support import read_column_by_id, load_tiktoken_encoding

JUNK, NO_LETTERS, COPY, NEAR_COPY, QUOTER, NO_TEXT, REPEATED = range(10_000, 10_007)


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.01"


def load_clean_texts(source):
    texts = read_column_by_id(source, "documents", "text")
    labels = read_column_by_id(source, "labels", "quality")
    return [
        text
        for doc_id, text in texts.items()
        if labels.get(doc_id) == 1 and len(text.split()) > 400
    ]


def test_each_stage_processes_previous_stage_output(spark, source):
    first, second, third, fourth, fifth = load_clean_texts(source)[:5]
    # Synthetic test data: corrupted text, duplicates, a quoted passage and edge-case rows.
    rows = [
        (1, first),
        (2, second),
        (JUNK, "### ".join(third.split())),
        (NO_LETTERS, "12"),
        (COPY, first),
        (NEAR_COPY, f"{first} and the end."),
        (QUOTER, third + "\n" + " ".join(second.split()[100:160])),
        (NO_TEXT, None),
        (REPEATED, fourth),
        (REPEATED, fourth),
        (None, fifth),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    conflicting_columns = {
        name: lit("mine") for name in ("score", "kept", "passages", "doc", "row")
    }
    docs_df = docs_df.withColumns(
        {"n_chars": length("text").cast("long")} | conflicting_columns
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    ids_by_stage = {}
    for name, stage in filter_stages:
        input_dtypes, docs_df = docs_df.dtypes, save(stage(spark, docs_df, source))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage[name] = {row.doc_id for row in docs_df.collect()}
    assert not ids_by_stage["quality"] & {JUNK, NO_TEXT}
    assert ids_by_stage["language"] == {1, 2, COPY, NEAR_COPY, QUOTER, REPEATED, None}
    assert ids_by_stage["near_duplicates"] == {1, 2, QUOTER, REPEATED, None}

    texts = {1: first, 2: second, QUOTER: third, REPEATED: fourth, None: fifth}
    expected = [
        (doc_id, text, len(text), *["mine"] * 5) for doc_id, text in texts.items()
    ]
    assert Counter(docs_df.collect()) == Counter(expected)
    encoding = load_tiktoken_encoding("byte_bpe_50k.tiktoken")
    token_counts = dict(
        pack_stage(spark, docs_df, source).groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        doc_id: len(encoding.encode_ordinary(text)) + 1
        for doc_id, text in texts.items()
    }


def test_language_filter_rejects_mislabelled_training_documents(
    spark, source, tmp_path
):
    # Synthetic test data: gibberish and two copies of a Japanese text, all labelled English.
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(80)
    )
    clean_texts = load_clean_texts(source)
    labels, texts = (
        read_column_by_id(source, "documents", name) for name in ("lang", "text")
    )
    rows = [(text, labels[doc_id]) for doc_id, text in texts.items()]
    mislabelled = [gibberish, *["これは試験のために作った日本語の文章です"] * 2]
    docs_df = spark.createDataFrame(
        rows + [(text, "en") for text in mislabelled], "text string, lang string"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    retained_texts = {
        row.text
        for row in keep_known_languages(spark, docs_df, str(tmp_path)).collect()
    }
    assert (
        retained_texts.issuperset(clean_texts)
        and len(retained_texts.intersection(mislabelled)) == 0
    )


def test_every_stage_handles_empty_input(spark, source):
    empty_df = save(read_table(spark, source, "documents").limit(0))
    assert all(
        stage(spark, empty_df, source).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


def test_run_packs_most_documents_and_removes_intermediate_output(spark, data_dir):
    entries_before = set(entries(spark, get_shared_dir(spark)))
    packed_df = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert len(set(entries(spark, get_shared_dir(spark))) - entries_before) == 1
    assert 120 < packed_df.select("doc_id").distinct().count() < 189
    *full_sequences, _ = sorted(
        packed_df.groupBy("sequence_id").sum("length").collect()
    )
    assert full_sequences == [
        (sequence_id, 1024) for sequence_id in range(len(full_sequences))
    ]
