import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from wattshed.llm.language import fit_dictionaries, identify_languages
from wattshed.llm.reports import document_languages
from wattshed.operators.tables import create_summary_df

# Syllables for two synthetic languages.
NORTH = "skr öl vik thr ung by".split()
SOUTH = "ña lo cia pe dor mi".split()


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [("north", generate_text(n, 60, NORTH)) for n in range(30)] + [
        ("south", generate_text(n, 60, SOUTH)) for n in range(20)
    ]
    rows += [(None, generate_text(1, 60)), ("silent", None), ("numeric", "1 2 3")]
    return fit_dictionaries(
        create_summary_df(spark, rows, "lang string, text string"),
        max_samples=15,
        sample_chars=200,
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir, sample_documents):
    result = (
        document_languages(spark, medium_dir)
        .toPandas()
        .merge(sample_documents, on="doc_id")
    )
    held_out = result[result.held_out]
    assert len(result) == len(sample_documents) and 0.2 < result.held_out.mean() < 0.3
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert result.score.between(0, 1).all() and held_out.rejected.mean() < 0.03


def test_dictionaries_are_size_limited_and_skip_texts_without_letters(dictionaries):
    assert list(dictionaries) == ["north", "south"]
    assert all(
        0 < len(content.decode()) <= 15 * 201 for content in dictionaries.values()
    )


def test_fits_dictionary_when_all_texts_are_duplicates(spark):
    duplicates_df = spark.range(20_000).selectExpr(
        "'echo' AS lang", "'Always the same' AS text"
    )
    assert fit_dictionaries(duplicates_df, max_samples=2) == {
        "echo": b"always the same"
    }


def test_uses_full_text_and_marks_texts_without_letters_undetermined(
    spark, dictionaries
):
    rows = [
        (1, generate_text(77, 20, NORTH) + " " + generate_text(78, 3000, SOUTH)),
        (2, generate_text(79, 40, NORTH).upper()),
        *EDGE_CASE_ROWS,
    ]
    result = identify_languages(documents(spark, rows), dictionaries).collect()
    result_by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows)
    assert (result_by_id[1].accepted_lang, result_by_id[2].accepted_lang) == (
        "south",
        "north",
    )
    assert {row.doc_id for row in result if row.best_lang == "und"} == {
        9001,
        9002,
        9003,
        9004,
    }
    assert result_by_id[9001].score == 0 and result_by_id[1].score > 0.99


def test_tie_resolves_to_first_language_and_is_rejected(spark, dictionaries):
    identical_dictionaries = dict.fromkeys(["b", "a"], dictionaries["north"])
    row = identify_languages(
        documents(spark, [(1, generate_text(80, 50, NORTH))]), identical_dictionaries
    ).first()
    assert (row.best_lang, row.accepted_lang, row.margin, row.score) == (
        "b",
        "und",
        0,
        0.5,
    )


def test_handles_empty_inputs(spark, dictionaries, no_documents):
    assert (
        fit_dictionaries(create_summary_df(spark, [], "lang string, text string")) == {}
    )
    assert identify_languages(no_documents, dictionaries).collect() == []
    assert (
        identify_languages(documents(spark, [(1, "words")]), {}).first().best_lang
        == "und"
    )
