"""Tests that near-duplicate clusters match a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import least, lit

from armlog.llm import hyperminhash, near_duplicates
from armlog.llm.components import connected_components
from armlog.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from armlog.llm.queries import near_duplicate_groups
from armlog.llm.ragged import Ragged, lengths_to_offsets
from armlog.llm.shared_shingles import count_shared_shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    replace_words,
    reference_tokenize,
    prose,
    load_reference_sql,
)
from tests.support.compare import assert_results_equal, run_sql


def brute_force_clusters(texts, shingle_size):
    word_lists = [
        reference_tokenize(" ".join(text) if isinstance(text, list) else text)
        for text in texts
    ]
    shingle_sets = [
        set(zip(*(words[shift:] for shift in range(min(shingle_size, len(words))))))
        for words in word_lists
    ]
    labels = list(range(len(shingle_sets)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            if left and 5 * (n_shared := len(left & right)) >= 4 * (
                len(left) + len(right) - n_shared
            ):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def build_sketches(hash_sets):
    return hyperminhash.sketch(
        Ragged(
            np.sort(hash_sets).ravel(), lengths_to_offsets([len(s) for s in hash_sets])
        )
    )


def test_query_matches_reference_sql(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    expected = run_sql(source, load_reference_sql("near_duplicate_groups"))
    assert False in expected["kept"].to_pylist()
    assert_results_equal(near_duplicate_groups(spark, source), expected)


def test_clusters_match_brute_force_with_oversized_buckets(spark):
    rng = random.Random(7)
    template = prose(150, "template")
    notice = prose(60, "notice")
    variants = [
        replace_words(template, rng.sample(range(150), rng.randint(1, 4)), n)
        for n in range(150)
    ]
    near_copies = [replace_words(text, [70], "twin") for text in variants[:40]]
    boilerplate = [notice + prose(rng.randint(5, 40), n) for n in range(100)]
    sliding_windows = [
        prose(400, "chain")[start : start + 100] for start in range(0, 300, 10)
    ]
    threshold_cases = [
        prose(104, 1),
        prose(104, 1)[:84],
        prose(105, 2),
        prose(105, 2)[:84],
    ]
    long_text = prose(100_000, "long")
    texts = (
        variants
        + near_copies
        + boilerplate
        + sliding_windows
        + threshold_cases
        + [long_text, replace_words(long_text, [5])]
    )
    texts += [template] * 50 + EDGE_CASE_TEXTS * 2 + ["One  TWO", "one\ntwo", "É", "é"]
    rng.shuffle(texts)
    result_df = group_near_duplicates(create_corpus_df(spark, texts), tile_docs=4)
    assert sorted(result_df.collect()) == brute_force_clusters(texts, 5)


def test_deduplication_preserves_columns_and_keeps_one_row_per_cluster(spark):
    text, other_text = prose(100, 1), prose(100, 2)
    ids = [-(2**63), 5, 5, 2**63 - 1, None, None, 6, 6, 7]
    texts = [
        text,
        text,
        text,
        replace_words(text, [0]),
        text,
        text,
        other_text,
        None,
        None,
    ]
    docs = create_corpus_df(spark, texts, ids).withColumns(
        {"kept": lit("mine"), "rank": lit(9)}
    )
    deduplicated = drop_near_duplicates(docs).sort("doc_id").collect()
    assert [row.doc_id for row in deduplicated] == [None, None, -(2**63), 6, 7]
    assert deduplicated[3] == (6, " ".join(other_text), "mine", 9)


def test_empty_input_has_no_clusters(spark):
    assert group_near_duplicates(create_corpus_df(spark, [])).isEmpty()


def test_counts_only_shingles_shared_across_components(spark):
    texts = [prose(60, "notice") + prose(n, n) for n in (0, 14, 14, 80, 80)]
    docs = create_corpus_df(spark, texts).withColumns(
        {"component": least("doc_id", lit(3))}
    )
    result_df = count_shared_shingles(docs.withColumn("n_shingles", lit(100)), 5)
    assert sorted(result_df.collect()) == list(enumerate([56, 70, 70, 56, 56]))


def test_template_just_below_threshold_skips_cross_tile_comparisons(spark, monkeypatch):
    candidate_counts = []
    original_tiles_across = near_duplicates._tiles_across

    def spy_tiles_across(candidates, tile_docs):
        candidate_counts.append(candidates.count())
        return original_tiles_across(candidates, tile_docs)

    monkeypatch.setattr(near_duplicates, "_tiles_across", spy_tiles_across)
    docs = create_corpus_df(
        spark,
        [
            replace_words(prose(113, "template"), range(100, 113), n)
            for n in range(1000)
        ],
    )
    assert group_near_duplicates(docs, tile_docs=16).where("kept").count() == 1000
    assert candidate_counts == [0]


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(8).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(500, 999)]
    result_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    expected = [(n, 0) for n in range(1, 100)] + [(n, 500) for n in range(501, 1000)]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize("size", [9, 90, 2700])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(1000, size * 10 // 9), dtype="u8"
    )
    left = build_sketches(hashes[:, :size])
    right = build_sketches(hashes[:, -size:])
    band_width = hyperminhash.choose_band_width(0.8)
    sizes = np.full(1000, size)
    band_matches = hyperminhash.compute_band_keys(
        left, band_width
    ) == hyperminhash.compute_band_keys(right, band_width)
    assert band_matches.any(axis=1).all() and band_matches.mean() == pytest.approx(
        0.8**band_width, abs=0.02
    )
    estimates, n_used = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert hyperminhash.may_reach_threshold(estimates, n_used, 0.8).all()


def test_expected_collisions_match_observed_rate_for_disjoint_sets():
    registers = build_sketches(
        np.random.default_rng(9).integers(2**64, size=(400, 999), dtype="u8")
    )
    collisions = (
        (registers[:200, None] == registers[200:]) & (registers[200:] > 0)
    ).sum(axis=2)
    expected = hyperminhash.expected_collisions(np.array(999), np.array(999))
    assert collisions.mean() == pytest.approx(expected, rel=0.1)
