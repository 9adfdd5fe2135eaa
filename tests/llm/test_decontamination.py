import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    replace_words,
)
from wattshed.llm.decontamination import (
    SEED_MASKS,
    MIN_ITEM_WORDS,
    WINDOW_WORDS,
    drop_contaminated,
    find_contamination,
)
from wattshed.llm.reports import benchmark_overlaps
from wattshed.operators.tables import create_summary_df

BENCHMARK_ITEMS = {
    size: generate_text(1000 + size, size) for size in (5, 8, 10, 15, 40)
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_summary_df(
        spark,
        [*BENCHMARK_ITEMS.items(), (40, BENCHMARK_ITEMS[40]), (1, None), (2, "")],
        "item_id long, text string",
    )


def overlaps_by_brute_force(text, item):
    words, item = dict(enumerate(text.split())), item.split()
    window = min(16, len(item))
    return len(item) >= 8 and any(
        5
        * sum(
            words.get(offset + pos) != item[pos] for pos in range(start, start + window)
        )
        <= window
        for offset in range(-len(item), len(words))
        for start in range(len(item) - window + 1)
    )


@pytest.mark.parametrize("window", range(MIN_ITEM_WORDS, WINDOW_WORDS + 1))
def test_seed_masks_cover_all_allowed_substitution_patterns(window):
    seeds = [
        {start + pos for pos, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(window - len(mask) + 1)
    ]
    for substituted in combinations(range(window), window // 5):
        assert any(seed.isdisjoint(substituted) for seed in seeds)


def test_find_contamination_matches_brute_force(spark, benchmark):
    rng, rows = random.Random(0), []
    for doc_id in range(200):
        size = rng.choice(list(BENCHMARK_ITEMS))
        # Deliberately corrupt the passages, some beyond the allowed number of substitutions.
        passage = replace_words(
            BENCHMARK_ITEMS[size], rng.sample(range(size), rng.randrange(size // 2 + 1))
        )
        passage = passage.split(" ", doc_id % 3)[-1]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 4)} {passage} {generate_text(1, doc_id % 5)}",
            )
        )
    result = find_contamination(documents(spark, rows), benchmark).collect()
    expected = {
        (n, size)
        for n, text in rows
        for size, item in BENCHMARK_ITEMS.items()
        if overlaps_by_brute_force(text, item)
    }
    assert 50 < len(expected) < 150
    assert {
        (row.doc_id, overlap.item_id) for row in result for overlap in row.overlaps
    } == expected


def test_reports_overlap_offsets_and_keeps_edge_case_rows(spark, benchmark):
    reformatted = (
        replace_words(BENCHMARK_ITEMS[40], [9, 20]).upper().replace(" ", "!!\n")
    )
    leaks = [
        (1, f"{generate_text(1, 9000)} {reformatted}"),
        (2, f"{BENCHMARK_ITEMS[8]} and {BENCHMARK_ITEMS[8]}"),
    ]
    leaks += [(None, BENCHMARK_ITEMS[10]), (9008, BENCHMARK_ITEMS[10])]
    partial_matches = [
        (3, " ".join(BENCHMARK_ITEMS[15].split()[:8])),
        (4, " ".join(BENCHMARK_ITEMS[15].split()[8:])),
    ]
    docs = documents(spark, [*leaks, *partial_matches, *EDGE_CASE_ROWS], partitions=1)
    result = find_contamination(docs, benchmark).collect()
    assert len(result) == len(leaks) + len(partial_matches) + len(EDGE_CASE_ROWS)
    assert {row.doc_id: row.overlaps for row in result if row.contaminated} == {
        1: [(9000, 9040, 38, 40)],
        2: [(0, 8, 8, 8), (9, 17, 8, 8)],
        None: [(0, 10, 10, 10)],
        9008: [(0, 10, 10, 10)],
    }
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        [*partial_matches, *EDGE_CASE_ROWS]
    )


def test_reports_every_item_when_document_contains_entire_benchmark(spark):
    items = [(n, generate_text(20_000 + n, 40)) for n in range(3000)]
    docs = documents(spark, [(1, "\n".join(text for _, text in items))])
    result = find_contamination(
        docs, create_summary_df(spark, items, "item_id long, text string")
    ).first()
    assert result.overlaps == [(40 * n, 40 * (n + 1), 40, n) for n, _ in items]


def test_detects_item_truncated_at_both_ends(spark, benchmark):
    excerpt = " ".join(BENCHMARK_ITEMS[40].split()[10:30])
    assert find_contamination(
        documents(spark, [(1, excerpt)]), benchmark
    ).first().overlaps == [(0, 20, 20, 40)]


def test_report_flags_all_verbatim_matches_and_few_other_documents(
    spark, medium_dir, sample_documents
):
    items = [
        " ".join(row.text.split())
        for row in spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()
    ]
    result = (
        benchmark_overlaps(spark, medium_dir)
        .toPandas()
        .merge(sample_documents, on="doc_id")
    )
    has_verbatim_match = result.text.map(
        lambda text: any(item in " ".join(text.split()) for item in items)
    )
    assert has_verbatim_match.any() and result.contaminated[has_verbatim_match].all()
    assert result.contaminated[~has_verbatim_match].mean() < 0.01


def test_handles_empty_inputs(spark, benchmark, no_documents):
    assert find_contamination(no_documents, benchmark).collect() == []
    assert (
        not find_contamination(
            documents(spark, [(1, BENCHMARK_ITEMS[40])]), benchmark.limit(0)
        )
        .first()
        .contaminated
    )
