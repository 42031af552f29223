"""Read the shop tables or a raw delivery from a directory, detecting the storage format.

Schemas are explicit, so opening a Parquet table does not trigger a Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.model import TABLES, Shop
from tillbook.session import warn_if_skew_undetectable
from tillbook.sources.csv_files import locate_csv, read_numbered_csv
from tillbook.sources.files import HadoopFileSystem
from tillbook.sources.store import Store


def read_shop(spark: SparkSession, input_dir: str) -> Shop:
    """Read typed tables from the latest snapshot, falling back to ``shop_<table>.parquet``."""
    warn_if_skew_undetectable(spark)
    store = Store(spark, input_dir)

    def read_table(name: str) -> DataFrame:
        path = f"{input_dir}/shop_{name}.parquet"
        if not store.files.exists(path):
            raise FileNotFoundError(f"No table at {path}")
        return spark.read.schema(TABLES[name].schema).parquet(path)

    return store.latest() or Shop(read_table)


def read_delivery(spark: SparkSession, input_dir: str, multiline: bool = True) -> Shop:
    """Read numbered, unvalidated text records from ``raw_<table>.parquet``, falling back to CSV."""
    warn_if_skew_undetectable(spark)
    fs = HadoopFileSystem(spark, input_dir)

    def read_table(name: str) -> DataFrame:
        table = TABLES[name]
        path = f"{input_dir}/raw_{name}.parquet"
        if fs.exists(path):
            return spark.read.schema(table.delivery_schema).parquet(path)
        return read_numbered_csv(
            spark, locate_csv(spark, input_dir, name), table.columns, multiline
        )

    return Shop(read_table)
