import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows
from wattshed.llm import sharding
from wattshed.llm.reports import shard_assignments
from wattshed.llm.sharding import (
    sample_multivariate_hypergeometric,
    sample_transfer_counts,
    shard_rows,
    shard_table,
    write_shards,
)


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    category_sizes = np.array([3, 0, 4, 2])
    sample_counts = Counter(
        tuple(sample_multivariate_hypergeometric(rng, category_sizes, 4))
        for _ in range(6000)
    )
    for sample, count in sample_counts.items():
        assert count / 6000 == pytest.approx(
            math.prod(map(math.comb, category_sizes, sample)) / math.comb(9, 4),
            abs=0.02,
        )


@pytest.mark.parametrize("scale", [1, 10**10])
def test_transfer_counts_sum_to_source_and_target_sizes(scale):
    source_sizes = np.array([5, 0, 17, 1, 7]) * scale
    target_sizes = np.array([10, 10, 0, 10]) * scale
    matrix = np.stack(
        [
            sample_transfer_counts(source, source_sizes, target_sizes, seed=3)
            for source in range(5)
        ]
    )
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )


def test_shuffle_is_uniform_and_depends_on_seed_not_input_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "SOURCE_ROWS", 700)
    for name, ids in (("large", range(3900)), ("small", range(3900, 4000))):
        pq.write_table(
            pa.table({"id": list(ids)}),
            tmp_path / f"{name}.parquet",
            row_group_size=300,
        )

    def get_shuffled_positions(split_bytes, seed):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        return [
            1000 * row.shard + row.slot
            for row in sorted(shard_table(session, str(tmp_path), 4, seed).collect())
        ]

    baseline = get_shuffled_positions("128m", seed=0)
    reseeded = get_shuffled_positions("128m", seed=1)
    assert sorted(baseline) == list(range(4000)) and baseline == get_shuffled_positions(
        "4k", seed=0
    )
    for other in (range(4000), reseeded):
        bin_counts = np.histogram2d(baseline, other, bins=8)[0]
        assert (
            20 < ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum() < 90
        )


def test_edge_case_rows_round_trip_with_unique_slots(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    write_shards(shard_rows(docs_df, 3), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(stored_df.columns) == sorted(docs_df.columns)
    assert sort_rows(stored_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )
    expected_slots = [
        (shard, slot) for shard, size in enumerate([4, 4, 3]) for slot in range(size)
    ]
    assert sorted(stored_df.select("shard", "slot").collect()) == expected_slots


def test_report_computes_text_checksums_with_more_shards_than_rows(spark, tmp_path):
    documents(spark, [(1, None), (2, "é")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(shard_assignments(spark, str(tmp_path)).collect())
    assert [row[:4] for row in rows] == [
        (1, 1, 0, "rows"),
        (2, 3, zlib.crc32("é".encode()), "rows"),
    ]
    assert sorted(row[4:] for row in rows) == [(0, 0, None), (1, 0, None)]


def test_empty_table_returns_no_rows(no_documents):
    assert shard_rows(no_documents, 8).collect() == []
