"""The cleaned and modelled layers as DataFrames, built from the raw tables.

Jobs compose these. Deduplication stores the cleaned rows when it is called;
everything after it is lazy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gradeline.operators import cleaning, modelling
from gradeline.sources.tables import read_citations


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver from the raw citation table (not written)."""
    return cleaning.build_silver(read_citations(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned citation rows before deduplication (not written)."""
    return cleaning.clean_citations(read_citations(spark, data_dir))


@dataclass(frozen=True)
class Gold:
    fact: DataFrame
    restaurants: DataFrame

    @property
    def visits(self) -> DataFrame:
        """Visits with their restaurant's current name, borough and cuisine."""
        return modelling.enrich_visits(self.fact, self.restaurants)

    def visits_with(self, *columns: str) -> DataFrame:
        return modelling.enrich_visits(self.fact, self.restaurants, columns)


def gold_from_silver(silver_df: DataFrame) -> Gold:
    return Gold(modelling.fact_inspections(silver_df), modelling.dim_restaurant(silver_df))


def gold(spark: SparkSession, data_dir: str) -> Gold:
    """The visit fact over Silver, and the restaurant dimension over cleaned
    rows: deduplication cannot change a latest value, so the dimension skips
    it and the plan deduplicates once, for the fact's counts."""
    rows = cleaned(spark, data_dir)
    return Gold(modelling.fact_inspections(cleaning.deduplicate(rows)), modelling.dim_restaurant(rows))


def outcomes(spark: SparkSession, data_dir: str) -> Gold:
    """Visit outcomes and the restaurant dimension, built from cleaned rows
    without deduplication, which changes neither (see
    :func:`gradeline.operators.modelling.visit_outcomes`). The fact carries no
    violation counts; reports needing counts use :func:`gold`."""
    rows = cleaned(spark, data_dir)
    return Gold(modelling.visit_outcomes(rows), modelling.dim_restaurant(rows))
