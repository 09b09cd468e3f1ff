"""Tests that tiled top-k vector search matches a brute-force search."""

import math
import random

import numpy as np
from pyspark.sql.functions import lit

from armlog.llm.queries import nearest_embeddings
from armlog.llm.search import quantise, top_k
from tests.llm.support import load_reference_sql
from tests.support.compare import assert_results_equal, run_sql


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def brute_force_top_k(queries, vectors, k, skip_same_id):
    def clamped_dot_product(left, right):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(left, right))))

    for query_id, query in queries:
        scored = [
            (-clamped_dot_product(query, v), n)
            for n, v in vectors
            if not skip_same_id or n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_nearest_embeddings_matches_reference_sql(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    expected = run_sql(source, load_reference_sql("nearest_embeddings"))
    assert len(expected) == 200
    assert_results_equal(nearest_embeddings(spark, source), expected)


def test_breaks_ties_across_blocks_shards_and_merge_levels(spark):
    rng = random.Random(2)
    vectors = [(n, rng.choices((-1, 0, 1), k=3)) for n in range(-150, 150)]
    input_dfs = (
        create_vectors_df(spark, rows).withColumn("shard", lit("x"))
        for rows in (vectors[::5], vectors)
    )
    result_df = top_k(*input_dfs, 7, skip_same_id=True, block_components=100, fan_in=3)
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(vectors[::5], vectors, 7, True)
    )


def test_breaks_ties_across_tiles_within_shard(spark):
    matrix = np.random.default_rng(3).integers(-9, 10, (40_000, 4))
    vectors_df = create_vectors_df(spark, list(enumerate(matrix.tolist())))
    actual = top_k(vectors_df.where("vec_id < 300"), vectors_df, 5).collect()
    expected = np.argsort(-matrix[:300] @ matrix.T, axis=1, kind="stable")[:, :5]
    assert [row.vec_id for row in sorted(actual)] == expected.ravel().tolist()


def test_handles_edge_case_vectors(spark):
    vectors = [(-(2**63), [1]), (0, []), (1, [2**31 + 1, 1])]
    vectors += [(2, [2**31 + 1, 2, 5]), (3, [-(2**62)])]
    df = create_vectors_df(
        spark, [*vectors, *vectors, (1, [0, 0]), (4, None), (None, [9, 9])]
    )
    assert sorted(top_k(df, df, 10).collect()) == list(
        brute_force_top_k(vectors, vectors, 10, False)
    )
    assert (
        top_k(df, create_vectors_df(spark, [])).isEmpty()
        and top_k(create_vectors_df(spark, []), df).isEmpty()
    )


def test_only_finite_vectors_are_quantised(spark):
    rows = [
        ([0.5, -0.0001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    actual = (
        spark.createDataFrame(rows, "v array<float>").select(quantise("v")).collect()
    )
    assert [row[0] for row in actual] == [[512, -1], [], None, None, None, None]
