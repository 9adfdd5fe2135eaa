import random
from itertools import combinations

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    replace_words,
    split_on_whitespace,
)
from wattshed.llm import near_duplicates
from wattshed.llm.group_links import spanning_links
from wattshed.llm.minhash import MinHasher
from wattshed.llm.near_duplicates import find_near_duplicate_groups
from wattshed.llm.reports import duplicate_groups
from wattshed.llm.statements import DUPLICATE_GROUPS_SQL
from wattshed.operators.tables import create_summary_df


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def make_similar_set_pairs(num_shared, num_unique, num_pairs):
    """Generate pairs of sets with ``num_shared`` common elements and ``num_unique`` elements unique to each set."""
    elements = (
        np.random.default_rng(0)
        .integers(0, 2**63, (num_pairs, num_shared + 2 * num_unique))
        .astype(np.uint64)
    )
    return list(elements[:, : num_shared + num_unique]), list(elements[:, num_unique:])


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize(("shared", "own"), [(0, 100), (100, 50)])
def test_jaccard_estimates_correct_for_random_collisions(bits, shared, own):
    hasher = MinHasher(bands=32, rows=4, bits=bits)
    left, right = (
        hasher.signatures(hasher.minima(sets))
        for sets in make_similar_set_pairs(shared, own, 400)
    )
    assert left.shape == (400, 2 * bits)
    assert hasher.estimates(left, right).mean() == pytest.approx(
        shared / (shared + 2 * own), abs=0.015
    )


def test_pairs_at_threshold_share_lsh_band_and_pass_cutoff():
    hasher = MinHasher()
    left, right = map(hasher.minima, make_similar_set_pairs(80, 10, 5000))
    shared_bands = hasher.band_keys(left) == hasher.band_keys(right)
    assert shared_bands.any(axis=1).all() and shared_bands.mean() == pytest.approx(
        0.8**5, abs=0.01
    )
    assert (
        hasher.estimates(hasher.signatures(left), hasher.signatures(right)).min()
        > hasher.cutoff(0.8)
        > 0.6
    )


def test_spanning_links_preserve_connectivity_across_blocks_with_few_edges(spark):
    rng = random.Random(1)
    members = [
        (node % 3, node, rng.random(), 0.1, rng.uniform(0, 55)) for node in range(240)
    ]

    def build_match_predicate(rows):
        positions = rows["place"].to_numpy()
        return lambda left, right: abs(positions[left] - positions[right]) < 1

    members_df = create_summary_df(
        spark,
        members,
        "group long, node long, centrality double, weight double, place double",
    )
    expected_edges = [
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and abs(a[4] - b[4]) < 1
    ]
    edges = spanning_links(members_df, build_match_predicate).collect()
    assert reference_connected_components(
        range(240), edges
    ) == reference_connected_components(range(240), expected_edges)
    clique_df = create_summary_df(
        spark, [(0, node, 1.0, 0.01, 0.0) for node in range(3000)], members_df.schema
    )
    assert spanning_links(clique_df, build_match_predicate).count() == 2999


def test_groups_match_brute_force_with_skew_boilerplate_chains_and_edge_cases(spark):
    rng = random.Random(2)
    original = generate_text(1, 100)
    boundary_text = generate_text(2, 14)
    rows = [
        (n, replace_words(original, rng.sample(range(0, 100, 6), n % 5)))
        for n in range(10, 90)
    ]
    rows += [
        (200 - n, replace_words(generate_text(3, 120), range(0, 12 * n, 6)))
        for n in range(10)
    ]
    rows += [
        (300 + n, " ".join(boundary_text.split()[:num_words]))
        for n, num_words in enumerate([14, 12, 10])
    ]
    rows += [
        (400, "Two words"),
        (401, "two\nWORDS "),
        (402, "words two"),
        (403, "É"),
        (404, "é"),
        (405, None),
    ]
    rows += [
        (600 + n, f"{generate_text(6, 100)} {generate_text(600 + n, 8 + n // 2)}")
        for n in range(60)
    ]
    rows += [
        (500, "short"),
        (500, generate_text(5, 40)),
        (501, generate_text(5, 40)),
        (502, "short"),
        *EDGE_CASE_ROWS,
    ]

    words = {
        doc_id: split_on_whitespace(text) for doc_id, text in rows if doc_id is not None
    }
    shingles = {
        n: {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}
        for n, tokens in words.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0 < 4 * len(shingles[a] | shingles[b]) <= 5 * len(shingles[a] & shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    assert (roots[200], roots[301], roots[302], roots[401]) == (191, 300, 302, 400)
    assert (roots[617], roots[618]) == (600, 618)

    groups_df = find_near_duplicate_groups(documents(spark, rows), block_rows=8).drop(
        "n_rows"
    )
    assert sorted(groups_df.collect()) == sorted(
        (n, len(shingles[n]), root, n == root) for n, root in roots.items()
    )


def test_shared_boilerplate_does_not_create_oversized_buckets(spark, monkeypatch):
    max_bucket_sizes = []
    original_spanning_links = near_duplicates.spanning_links

    def spy_spanning_links(members_df, build_predicate):
        max_bucket_sizes.append(
            members_df.groupBy("group").count().agg({"count": "max"}).first()[0] or 0
        )
        return original_spanning_links(members_df, build_predicate)

    monkeypatch.setattr(near_duplicates, "spanning_links", spy_spanning_links)
    rows = [
        (n, f"{generate_text(0, 100)} {generate_text(n, 20)}") for n in range(1, 400)
    ]
    assert (
        find_near_duplicate_groups(documents(spark, rows), block_rows=20)
        .filter("NOT kept")
        .isEmpty()
    )
    assert max_bucket_sizes[0] <= 20


def test_report_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        duplicate_groups(spark, medium_dir), DUPLICATE_GROUPS_SQL, medium_dir
    )


def test_empty_input_returns_no_groups(no_documents):
    assert find_near_duplicate_groups(no_documents).collect() == []
