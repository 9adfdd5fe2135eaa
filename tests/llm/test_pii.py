"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from wattshed.llm.pii import find_personal_data, fit_span_model, redact_personal_data
from wattshed.llm.pii_labelers import find_candidates
from wattshed.llm.reports import personal_data_findings

TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+1",
    "(",
    "0",
    "1.2",
    "256",
    "255.0.",
    "4111",
    "4111111111111111",
    "é🙂",
]
REDACTIONS = {
    "🙂 write to kim.lee@mail.example.org today": "🙂 write to [EMAIL] today",
    "from 10.0.12.7 with 4111 1111 1111 1111, or +49 30 5550 1234.": "from [IP] with [CARD], or [PHONE].",
    "root@10.0.12.7 overlaps": "[EMAIL] overlaps",
    "my email is kim [at] example [dot] com, yes": "my email is [EMAIL], yes",
    "call me on (415) 555-0134 soon": "call me on [PHONE] soon",
    "her SSN is 219-09-9999.": "her SSN is [SSN].",
    "account DE89 3704 0044 0532 0130 00 please": "account [IBAN] please",
    'token = "9f8e7d6c5b4a39281706f5e4"': 'token = "[SECRET]"',
    "signed Maria Schmidt, who lives at 12 Maple Grove Road": "signed [NAME], who lives at [ADDRESS]",
    "client 2001:db8::8a2e:370:7334 left": "client [IP] left",
}
NON_PII_TEXTS = [
    "order 415-555-0134 has shipped",
    "serial 000-12-3456 and batch 7-219-09-9999-3",
    "the sum was 9807915762804491 at 12:30:45",
    "version 1.2.3.400 of the John Carter Museum guide",
    "password: xxxxxxxxxx",
]


def reference_base_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for _, span in find_candidates(pa.array([text])) if span.base
    ] == reference_base_spans(text)


def test_long_character_runs_do_not_cause_catastrophic_backtracking():
    texts = pa.array(
        [
            "a" * 500_000 + " @",
            "1" * 500_000,
            "0" * 9000 + "1.2.3.4",
            "+1" + " " * 500_000,
        ]
    )
    assert [(row, span.kind) for row, span in find_candidates(texts) if span.base] == [
        (2, "ip")
    ]


@pytest.fixture(scope="module")
def rows():
    return [
        *enumerate(
            [*REDACTIONS, *NON_PII_TEXTS, generate_text(0, 9000) + " end@example.com"]
        ),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def model(spark, rows):
    return fit_span_model(documents(spark, rows))


def test_redacts_pii_and_preserves_similar_non_pii_text(spark, rows, model):
    docs = documents(spark, rows)
    redacted_df = redact_personal_data(docs, model)
    expected = [
        (n, text and REDACTIONS.get(text, text.replace("end@example.com", "[EMAIL]")))
        for n, text in rows
    ]
    assert redacted_df.columns == docs.columns
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_reports_all_overlapping_base_spans_with_code_point_offsets(spark, model):
    spans = (
        find_personal_data(documents(spark, [(1, "🙂 root@10.0.12.7")]), model)
        .first()
        .spans
    )
    assert [span[:4] for span in spans] == [("email", 2, 16, True), ("ip", 7, 16, True)]


def test_report_counts_and_hashes_base_spans(spark, medium_dir, sample_documents):
    result = (
        personal_data_findings(spark, medium_dir)
        .toPandas()
        .merge(sample_documents, on="doc_id")
    )
    assert (
        len(result) == len(sample_documents)
        and result.spans.str.contains("secret").any()
    )
    for row in result.itertuples():
        spans = [":".join(map(str, span)) for span in reference_base_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_handles_empty_inputs(spark, no_documents):
    untrained_model = fit_span_model(no_documents)
    assert find_personal_data(no_documents, untrained_model).collect() == []
    docs = documents(spark, [(1, "Mr Smith, a@b.org")])
    assert (
        redact_personal_data(docs, untrained_model).first().text == "Mr Smith, [EMAIL]"
    )
