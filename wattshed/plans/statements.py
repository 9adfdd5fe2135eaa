"""Reference SQL statements, in DuckDB's dialect, against which the Spark plans are tested.

``sql/<name>.sql`` defines the expected output of ``<name>`` from the raw tables and is not optimized for scale.
A ``${other}`` placeholder expands to ``sql/other.sql`` as a subquery.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).with_name("sql")


def load_statement(name: str) -> str:
    """Load a plan's SQL statement with all subquery placeholders expanded."""
    return expand_subqueries((SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace every ``${name}`` with that statement as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
