"""Shared loading steps of the named queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salesgrid.operators.star import sales_lines
from salesgrid.operators.weeks import label_weeks
from salesgrid.sources.tables import Star, load_star


@dataclass(frozen=True)
class Inputs:
    """The typed star plus derived calendar weeks and typed lines."""

    star: Star
    weeks: DataFrame
    lines: DataFrame

    @property
    def product(self) -> DataFrame:
        return self.star.product

    @property
    def store(self) -> DataFrame:
        return self.star.store

    @property
    def calendar(self) -> DataFrame:
        return self.star.calendar


def inputs_from_star(star: Star, restart_weeks_by: list[str] | None = None) -> Inputs:
    return Inputs(star=star, weeks=label_weeks(star.calendar, restart_weeks_by),
                  lines=sales_lines(star.sales))


def load_inputs(spark: SparkSession, data_dir: str,
                restart_weeks_by: list[str] | None = None) -> Inputs:
    """Load the star under ``data_dir`` and derive weeks and typed lines."""
    return inputs_from_star(load_star(spark, data_dir), restart_weeks_by)
