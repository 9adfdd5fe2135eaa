"""Parse lines of manually uploaded meter files into typed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.sources.schemas import MEASURES, SCHEMAS

# Fields in line order, each with its validation regex and the format description used in reject reasons.
FIELD_FORMATS = {
    "record_id": (r"[0-9]{1,18}", "1 to 18 digits"),
    "building_id": (r"[A-Za-z0-9]{1,10}", "1 to 10 letters or digits"),
    "reading_date": (r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "a yyyy-MM-dd date"),
    **dict.fromkeys(
        MEASURES, (r"(?:-?[0-9]+(?:\.[0-9]+)?)?", "empty or a plain number")
    ),
}


def parse_meter_lines(lines_df: DataFrame) -> DataFrame:
    """Skip header and blank lines, then add ``accepted``, ``reject_reason`` and the typed fields.

    Valid values never contain a comma or a quote, so splitting on commas accepts exactly the same lines as a
    full CSV parser. Values are cast but not cleaned; the typed fields are null for rejected lines.
    """
    split_df = lines_df.filter("line_no <> 1 AND line_text <> ''").withColumn(
        "fields", F.split("line_text", ",")
    )
    validated_df = split_df.withColumn("reject_reason", _first_parse_error())
    is_accepted = F.col("reject_reason").isNull()
    return validated_df.select(
        *lines_df.columns,
        is_accepted.alias("accepted"),
        "reject_reason",
        *[F.when(is_accepted, _cast_field(name)).alias(name) for name in FIELD_FORMATS],
    )


def _raw_field(name: str) -> Column:
    return F.get("fields", list(FIELD_FORMATS).index(name))


def _cast_field(name: str) -> Column:
    return F.btrim(_raw_field(name), F.lit('"')).try_cast(
        SCHEMAS["fact_energy"][name].dataType
    )


def _first_parse_error() -> Column:
    expected_count = len(FIELD_FORMATS)
    actual_count = F.size("fields")
    error = F.when(
        actual_count != expected_count,
        F.format_string(
            f"expected {expected_count - 1} commas, found %d", actual_count - 1
        ),
    )
    for name, (pattern, description) in FIELD_FORMATS.items():
        error = error.when(
            ~_raw_field(name).rlike(rf'\A(?:{pattern}|"{pattern}")\z'),
            f"{name} is not {description}",
        )
    return error.when(
        _cast_field("reading_date").isNull(),
        "reading_date is not a day of the calendar",
    )
