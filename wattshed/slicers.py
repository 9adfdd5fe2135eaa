"""Filters that restrict a report to a subset of the portfolio."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.period import Period


@dataclass(frozen=True)
class Slicers:
    """Date and building filters for a report. An empty filter matches all rows."""

    years: Sequence[int] = ()
    cities: Sequence[str] = ()
    building_types: Sequence[str] = ()
    building_ids: Sequence[str] = ()
    first_date: date | None = None
    last_date: date | None = None

    @property
    def narrows_dates(self) -> bool:
        return bool(self.years or self.first_date or self.last_date)

    def years_of(self, period: Period) -> list[int]:
        """Return the years in the period that overlap the date filters."""
        year_range = range(
            (self.first_date or period.start).year,
            (self.last_date or period.end).year + 1,
        )
        return [
            year
            for year in period.years
            if year in year_range and year in (self.years or year_range)
        ]

    def with_year_before(self) -> Slicers:
        """Return a copy that also includes the prior-year dates needed for year-over-year growth."""
        years = [year - offset for year in self.years for offset in (0, 1)]
        return replace(
            self,
            years=years,
            first_date=self.first_date and self.first_date - timedelta(days=366),
        )

    def selects(self, day: str) -> Column:
        """Build a predicate that applies the date filters to the column named by ``day``."""
        predicate = F.lit(True)
        if self.years:
            # The range looks redundant, but unlike the year() check it can be pushed down to the Parquet scan.
            in_range = F.col(day).between(
                date(min(self.years), 1, 1), date(max(self.years), 12, 31)
            )
            predicate &= in_range & F.year(day).isin(list(self.years))
        if self.first_date:
            predicate &= F.col(day) >= self.first_date
        if self.last_date:
            predicate &= F.col(day) <= self.last_date
        return predicate

    def buildings(self, buildings_df: DataFrame) -> DataFrame:
        """Filter the building dimension by city, building type and building ID."""
        filters = {
            "city": self.cities,
            "building_type": self.building_types,
            "building_id": self.building_ids,
        }
        for column, values in filters.items():
            if values:
                buildings_df = buildings_df.filter(F.col(column).isin(list(values)))
        return buildings_df

    def rows(
        self, df: DataFrame, buildings_df: DataFrame, day: str = "reading_date"
    ) -> DataFrame:
        """Filter ``df`` to the selected buildings and dates."""
        if self.narrows_dates:
            df = df.filter(self.selects(day))
        if self.building_ids:
            df = df.filter(F.col("building_id").isin(list(self.building_ids)))
        if self.cities or self.building_types:
            df = df.join(
                self.buildings(buildings_df).select("building_id"), "building_id"
            )
        return df
