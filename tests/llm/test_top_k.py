import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from wattshed.llm.reports import nearest_embeddings
from wattshed.llm.statements import NEAREST_EMBEDDINGS_SQL
from wattshed.llm.top_k import ImpactIndex, quantize_vectors, top_inner_products
from wattshed.operators.tables import create_summary_df


def top_k_by_brute_force(vectors, query_id, k):
    scores = [
        (vec_id, sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])))
        for vec_id in vectors
    ]
    return sorted(
        (entry for entry in scores if entry[0] != query_id),
        key=lambda entry: (-entry[1], entry[0]),
    )[:k]


def test_nearest_embeddings_matches_sql(spark, medium_dir):
    assert_matches_sql(
        nearest_embeddings(spark, medium_dir), NEAREST_EMBEDDINGS_SQL, medium_dir
    )


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 80),
    st.integers(1, 9),
    st.sampled_from([1, 3, 300, 10**8]),
)
def test_index_matches_brute_force_with_ties_and_coarse_impacts(
    seed, num_rows, num_dims, max_abs_value
):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(num_rows)
    vectors = rng.integers(-max_abs_value, max_abs_value + 1, (num_rows, num_dims))
    results = ImpactIndex(ids, vectors).search(vectors[0], 5, ids[0])
    assert list(zip(*results)) == top_k_by_brute_force(
        dict(zip(ids.tolist(), vectors.tolist())), ids[0], 5
    )


def test_search_stops_before_reading_all_postings():
    vectors = np.random.default_rng(0).laplace(0, 20, (4000, 64)).astype(np.int64)
    candidates, postings_read = ImpactIndex(np.arange(4000), vectors).possible_members(
        vectors[0], 5, 0
    )
    assert postings_read < 0.7 * vectors.size and len(candidates) <= 500


def test_edge_case_vectors_across_multiple_shards_and_blocks(spark):
    embeddings = dict(
        enumerate(np.random.default_rng(1).normal(0, 0.3, (30, 4)).tolist())
    )
    embeddings |= {vec_id: embeddings[0] for vec_id in range(30, 45)} | {
        50: [0.0] * 4,
        51: [],
        52: [-0.001, 2.0],
    }
    invalid_rows = [
        (60, None),
        (61, [1.0, None]),
        (62, [math.nan]),
        (63, [-math.inf]),
        (64, [1e30]),
        (None, [9.0]),
    ]
    duplicate_row = (0, embeddings[0])
    df = create_summary_df(
        spark,
        [*embeddings.items(), duplicate_row, *invalid_rows],
        "vec_id long, score array<double>",
    )
    vectors_df = df.withColumns(
        {"vector": quantize_vectors(F.col("score"), 256), "shard": F.lit("extra")}
    )
    results = top_inner_products(
        vectors_df, vectors_df, 5, shard_rows=20, block_rows=30
    ).collect()
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in embeddings.items()
    }
    assert sorted(results) == [
        (query, rank, *entry)
        for query in quantized
        for rank, entry in enumerate(top_k_by_brute_force(quantized, query, 5), 1)
    ]


def test_few_or_no_candidates(spark):
    vectors_df = create_summary_df(
        spark, [(1, [2]), (2, [-3])], "vec_id long, vector array<long>"
    )
    assert sorted(top_inner_products(vectors_df, vectors_df, 5).collect()) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []
