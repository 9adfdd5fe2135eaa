from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.portfolios import day
from wattshed.errors import DataCheckError, MissingTableError
from wattshed.operators.tables import create_summary_df
from wattshed.sources.csv_files import read_csv, write_csv
from wattshed.sources.inputs import RawTables
from wattshed.sources.schemas import SCHEMAS

# Synthetic strings that CSV writers and readers tend to corrupt.
EDGE_CASE_TEXTS = [
    " outer ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "line\nbreak",
    "windows\r\nbreak",
    "old\rbreak",
    "\n",
    "\t",
    " ",
    "#hash",
    "null",
    "\x00zero",
    "\ufeffmark",
    "next\x85line\u2028",
    "Zoë 🏢",
]


@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[::-1], ["first\r\nrow"]]
)
def test_csv_round_trip_preserves_strings(spark, tmp_path, texts):
    df = create_summary_df(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "a string, n int, b string",
    )
    write_csv(df, str(tmp_path / "texts"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "texts"), df.schema).collect(), df.collect()
    )


@pytest.mark.parametrize(
    "content",
    [
        "energy_source,effective_date,emission_factor\nRenewable,0,2020-01-01\n",
        "energy_source,emission_factor\nRenewable,0\n",
        "energy_source,emission_factor,effective_date\nRenewable,zero,2020-01-01\n",
    ],
)
def test_read_csv_fails_on_invalid_header_or_value(spark, tmp_path, content):
    (tmp_path / "factors.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path / "factors.csv"), SCHEMAS["dim_emission_factor"]
        ).collect()


def test_missing_table_or_type_mismatch_is_reported_by_name(spark, tmp_path):
    raw_tables = RawTables(spark, str(tmp_path))
    with pytest.raises(MissingTableError, match="fact_energy"):
        raw_tables.check_schemas(["fact_energy"])
    invalid_schema_df = spark.sql("SELECT 'x' AS energy_source, 1 AS emission_factor")
    invalid_schema_df.write.parquet(f"{tmp_path}/dim_emission_factor.parquet")
    with pytest.raises(
        DataCheckError,
        match="emission_factor should be double but is int.*date but is missing",
    ):
        raw_tables.check_schemas(["dim_emission_factor"])
