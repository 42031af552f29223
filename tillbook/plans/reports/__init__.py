"""Queries for the eight management reports, run individually or together."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from tillbook.operators import cohorts, sales
from tillbook.plans import YEAR_CLOSE
from tillbook.session import new_scratch_path
from tillbook.sources.folders import read_shop


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each first-purchase cohort over the following six months."""
    return cohorts.cohort_retention(read_shop(spark, data_dir).orders)
