import random
import re
from fractions import Fraction

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from wattshed.llm.license_texts import PHRASES
from wattshed.llm.licenses import containment_join, scan_licenses
from wattshed.llm.reports import license_findings
from wattshed.operators.tables import create_summary_df

REWORDED_BSD = """Redistribution and use in source and binary
forms, with or without changes, are permitted provided that the following conditions are met:"""


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    tokens = [f"t{n}" for n in range(25)]
    blocks = [
        sorted({*rng.choices(tokens, range(25, 0, -1), k=rng.randrange(50))})
        for _ in range(300)
    ]
    templates = [
        (f"t{n}", rng.sample([*tokens[:20], "absent"], size))
        for n, size in enumerate([1, 3, 3, 10, 14])
    ]
    blocks_df = create_summary_df(
        spark, enumerate(blocks), "id int, tokens array<string>"
    )
    joined_df = containment_join(blocks_df, templates, threshold)
    assert sorted(
        (row.id, row.label, row.containment) for row in joined_df.collect()
    ) == [
        (block_id, label, num_shared / len(words))
        for block_id, block in enumerate(blocks)
        for label, words in templates
        if (num_shared := len({*block} & {*words}))
        >= Fraction(str(threshold)) * len(words)
    ]


def test_finds_phrases_and_notices_at_any_offset_and_handles_edge_cases(
    spark, tmp_path
):
    rows = [
        (1, "MIT License; cc-BY cc by, the GNU General\nPublic_License"),
        (2, "license mit; apaché license; gnu general public"),
        (3, f"{generate_text(3, 5000)} Apache license"),
        *(
            (
                100 + offset,
                f"{generate_text(offset, offset)} {REWORDED_BSD} {generate_text(0, offset % 3 * 40)}",
            )
            for offset in range(70)
        ),
        *EDGE_CASE_ROWS,
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = license_findings(spark, str(tmp_path))

    def build_expected_row(doc_id, text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        matches = {
            pos: label
            for phrase, label in PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        labels = ",".join(sorted(set(matches.values())))
        prediction = (
            ("bsd", 18 / 19)
            if REWORDED_BSD in (text or "")
            else (labels, float(bool(matches)))
        )
        return (
            doc_id,
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            labels,
            *prediction,
        )

    assert sort_rows(findings_df.collect()) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_returns_no_findings(no_documents):
    assert scan_licenses(no_documents).collect() == []
