"""Date settings shared by every job: reporting period, train/test split and forecast horizon."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Period:
    """The reporting period from ``start`` to ``end`` inclusive. The model test split begins at ``test_start``."""

    start: date = date(2020, 1, 1)
    end: date = date(2024, 12, 31)
    test_start: date = date(2024, 1, 1)
    horizon_days: int = 90

    def __post_init__(self) -> None:
        if not self.start <= self.test_start <= self.end:
            raise ValueError(f"the test split must start inside the period: {self}")
        if self.horizon_days < 1:
            raise ValueError(f"the forecast horizon must be at least one day: {self}")

    @classmethod
    def of(cls, spark: SparkSession) -> Period:
        """Read the period from the session's ``spark.wattshed.*`` config, using defaults for unset keys."""

        def get_date_conf(key: str, default: date) -> date:
            return date.fromisoformat(
                spark.conf.get(f"spark.wattshed.{key}", default.isoformat())
            )

        return cls(
            start=get_date_conf("periodStart", cls.start),
            end=get_date_conf("periodEnd", cls.end),
            test_start=get_date_conf("testStart", cls.test_start),
            horizon_days=int(
                spark.conf.get("spark.wattshed.horizonDays", str(cls.horizon_days))
            ),
        )

    @property
    def forecast_start(self) -> date:
        return self.end + timedelta(days=1)

    @property
    def forecast_end(self) -> date:
        return self.end + timedelta(days=self.horizon_days)

    @property
    def years(self) -> range:
        return range(self.start.year, self.end.year + 1)

    def covers(self, date_col: str) -> str:
        """Return a SQL predicate that checks whether ``date_col`` is within the reporting period."""
        return (
            f"({date_col} >= DATE '{self.start}' AND {date_col} <= DATE '{self.end}')"
        )
