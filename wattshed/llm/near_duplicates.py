"""Near-duplicate document detection using b-bit MinHash, with exact verification on the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share an LSH band become candidates. Their similarity is estimated from the packed signatures,
   and pairs that may reach the threshold are clustered. Oversized buckets caused by boilerplate are first pruned of
   members with too much unique text to match anything in the bucket.
3. Only the texts of clustered documents are shuffled together to verify their links by exact Jaccard similarity.

Neither a bucket nor a cluster has to fit in a single task; see ``group_links``. Per-group aggregates are materialized
before being joined back to their members, because Spark cannot otherwise split a skewed group across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.llm.batches import (
    build_list_array,
    rebatch_by_bytes,
    slice_by_bytes,
    with_text_columns,
)
from wattshed.llm.components import find_connected_components
from wattshed.llm.group_links import LinkPredicate, spanning_links
from wattshed.llm.intermediates import materialize_narrow
from wattshed.llm.key_filter import build_key_filter
from wattshed.llm.minhash import MinHasher, intersection_size, shingle_sets
from wattshed.sources.scratch import materialize

BLOCK_TEXT_BYTES = 8 << 20
SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, bands array<long>"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    hasher: MinHasher = MinHasher(),
    block_rows: int = 512,
) -> DataFrame:
    """Return n_rows, n_shingles, component_id (smallest connected id) and kept (doc_id == component_id) per doc_id.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if their shingle sets have a
    Jaccard similarity of at least ``threshold``. There are no false positives; see ``MinHasher`` for the false negative
    rate. A text shorter than ``shingle_words`` is a single shingle. Null texts and texts without words are never linked.

    Rows with the same id count as one document, represented by the text with the most shingles. Rows with a null id are
    excluded, other columns are ignored, and empty input returns no rows. ``block_rows`` only affects performance.
    """
    sketches = materialize(_compute_sketches(docs, shingle_words, hasher))
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    dup_digests = materialize_narrow(
        by_digest.agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter(
            "n > 1"
        )
    )
    doc_nodes = sketches.join(dup_digests, "digest", "left").withColumn(
        "node", F.coalesce("first", "doc_id")
    )
    exact_dups = materialize_narrow(
        doc_nodes.filter("node != doc_id").select("doc_id", "node")
    )
    representatives = sketches.join(
        exact_dups, "doc_id", "left_anti"
    ).withColumnRenamed("doc_id", "node")
    members = materialize_narrow(_get_bucket_members(representatives))
    skewed_members = members.filter(F.col("size") > block_rows)
    if not skewed_members.isEmpty():
        enriched = skewed_members.join(
            representatives.select("node", "text_key", "n_shingles"), "node"
        )
        pruned = _prune_bucket_members(
            enriched,
            _prefilter_and_shingle(skewed_members, docs, shingle_words),
            threshold,
        )
        members = members.filter(F.col("size") <= block_rows).union(
            pruned.select(members.columns)
        )
    candidates = materialize_narrow(
        members.groupBy("node")
        .agg(
            F.collect_set("bucket").alias("buckets"), F.sum("size").alias("centrality")
        )
        .join(representatives.select("node", "text_key", "signature"), "node")
    )

    row_weight = F.lit(1 / block_rows)
    bucket_rows = candidates.select(
        F.explode("buckets").alias("group"),
        "node",
        "centrality",
        row_weight.alias("weight"),
        "signature",
    )
    clusters = find_connected_components(
        spanning_links(bucket_rows, _make_minhash_predicate(hasher, threshold))
    )

    text_weight = F.least(
        F.greatest(row_weight, F.octet_length("text") / BLOCK_TEXT_BYTES), F.lit(0.5)
    )
    cluster_nodes = clusters.select(
        F.col("root").alias("group"), F.explode(F.array("node", "root")).alias("node")
    )
    cluster_rows = materialize(
        cluster_nodes.distinct()
        .join(candidates.drop("buckets"), "node")
        .join(
            _prefilter_texts(cluster_nodes, docs).dropDuplicates(["node", "text_key"]),
            ["node", "text_key"],
        )
        .select(
            "group",
            "node",
            "centrality",
            text_weight.alias("weight"),
            "signature",
            "text",
        )
    )
    components = find_connected_components(
        spanning_links(
            cluster_rows,
            _make_exact_jaccard_predicate(hasher, threshold, shingle_words),
        )
    )

    dup_roots = exact_dups.join(components, "node", "left").select(
        "doc_id", F.coalesce("root", "node").alias("root")
    )
    return (
        sketches.join(dup_roots.union(components), "doc_id", "left")
        .select(
            "doc_id",
            "n_rows",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row per group from ``find_near_duplicate_groups``, plus all rows with a null id.

    If several rows share a kept id, the one with the longest text is kept. Documents without duplicates are not shuffled.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    duplicate_ids = materialize_narrow(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    may_be_duplicate = F.col("doc_id").isNotNull() & build_key_filter(
        duplicate_ids, id_hash
    ).may_hold(id_hash)
    longest_first = Window.partitionBy("doc_id").orderBy(
        F.length("row.text").desc(), "row.text"
    )
    deduplicated = (
        docs.filter(may_be_duplicate)
        .select("doc_id", F.struct("*").alias("row"))
        .join(duplicate_ids.filter("NOT kept"), "doc_id", "left_anti")
        .withColumn("place", F.row_number().over(longest_first))
        .filter("place = 1")
    )
    return docs.filter(~may_be_duplicate).union(deduplicated.select("row.*"))


def _compute_sketches(
    docs: DataFrame, shingle_words: int, hasher: MinHasher
) -> DataFrame:
    """Compute each id's shingle count, 128-bit shingle set digest, MinHash signature, band keys and text hash."""

    def sketch_batch(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, shingle_words)
        sizes = np.array([len(shingles) for shingles in sets], dtype=np.int64)
        minima = hasher.minima([shingles for shingles in sets if len(shingles)])
        signatures = iter(hasher.signatures(minima))
        band_rows = np.repeat(np.flatnonzero(sizes), hasher.bands)
        return {
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": [
                next(signatures).tobytes() if size else b"" for size in sizes
            ],
            "bands": build_list_array(
                band_rows, hasher.band_keys(minima).ravel(), len(texts)
            ),
        }

    row_sketches = with_text_columns(_with_text_key(docs), sketch_batch, SKETCH_SCHEMA)
    largest_sketch = F.max(
        F.struct("n_shingles", "text_key", "digest", "signature", "bands")
    )
    doc_sketches = row_sketches.groupBy("doc_id").agg(
        F.count("*").alias("n_rows"), largest_sketch.alias("sketch")
    )
    return doc_sketches.select("doc_id", "n_rows", "sketch.*")


def _with_text_key(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")
    )
    return keyed_docs.filter(F.col("doc_id").isNotNull())


def _get_bucket_members(representatives: DataFrame) -> DataFrame:
    """Return (bucket, node, size) rows for every LSH bucket with more than one representative."""
    band_keys = representatives.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = materialize_narrow(
        band_keys.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return band_keys.join(shared_buckets, "bucket")


def _prefilter_texts(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the texts of the ``wanted`` nodes without a shuffle. The result may include a few false positives."""
    may_match = build_key_filter(wanted, F.xxhash64("node")).may_hold(
        F.xxhash64("node")
    )
    return _with_text_key(docs).withColumnRenamed("doc_id", "node").filter(may_match)


def _prefilter_and_shingle(
    wanted: DataFrame, docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Filter like ``_prefilter_texts`` and return (text_key, shingles), using one Python worker per task for both."""
    node_filter = build_key_filter(wanted, F.xxhash64("node"))

    def shingle_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filtered_batches = (
            batch.take(node_filter.find(batch["doc_id"].to_numpy()))
            for batch in batches
        )
        for batch in filter(len, rebatch_by_bytes(filtered_batches)):
            sets = [
                shingles.view(np.int64)
                for shingles in shingle_sets(batch["text"], shingle_words)
            ]
            yield pa.record_batch({"text_key": batch["text_key"], "shingles": sets})

    hashed_docs = _with_text_key(docs).withColumn("doc_id", F.xxhash64("doc_id"))
    return hashed_docs.mapInArrow(
        shingle_partition, "text_key long, shingles array<long>"
    )


def _prune_bucket_members(
    members: DataFrame, shingles: DataFrame, threshold: float
) -> DataFrame:
    """Drop members whose upper bound on Jaccard similarity within their bucket is below ``threshold``.

    A shingle unique to one text (``private``) adds to all of its unions and none of its intersections. A text with n
    shingles, p of them unique, therefore has similarity at most (n - p) / (n + q) to a text with q unique shingles.
    """
    unique_counts = (
        shingles.select("text_key", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("text_key").alias("text_key"), F.max("text_key").alias("last_key"))
        .filter("text_key = last_key")
        .groupBy("text_key")
        .agg(F.count("*").alias("private"))
    )
    member_stats = materialize_narrow(
        members.join(unique_counts, "text_key", "left").fillna(0, ["private"])
    )
    bucket_minima = materialize_narrow(
        member_stats.groupBy("bucket").agg(F.min("private").alias("least_private"))
    )
    max_similarity = F.expr("(n_shingles - private) / (n_shingles + least_private)")
    return member_stats.join(bucket_minima, "bucket").filter(
        max_similarity >= threshold
    )


def _make_minhash_predicate(hasher: MinHasher, threshold: float) -> LinkPredicate:
    cutoff = hasher.cutoff(threshold)

    def prepare(batch: pa.RecordBatch) -> Callable:
        signatures = np.frombuffer(
            b"".join(batch["signature"].to_pylist()), np.uint64
        ).reshape(len(batch), -1)
        return (
            lambda left, right: hasher.estimates(signatures[left], signatures[right])
            >= cutoff
        )

    return prepare


def _make_exact_jaccard_predicate(
    hasher: MinHasher, threshold: float, shingle_words: int
) -> LinkPredicate:
    prepare_minhash = _make_minhash_predicate(hasher, threshold)
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
        overlap = intersection_size(left, right)
        return denominator * overlap >= numerator * (len(left) + len(right) - overlap)

    def prepare(batch: pa.RecordBatch) -> Callable:
        is_candidate = prepare_minhash(batch)
        texts = batch["text"]
        sets = [
            shingles
            for chunk in slice_by_bytes(texts)
            for shingles in shingle_sets(texts[chunk], shingle_words)
        ]

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = is_candidate(left, right)
            pairs = zip(left[is_match].tolist(), right[is_match].tolist())
            is_match[is_match] = [meets_threshold(sets[i], sets[j]) for i, j in pairs]
            return is_match

        return verify_pairs

    return prepare
