"""Read landed tables with their explicit schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtide.schemas import LANDED
from adtide.session import apply_defaults


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table below ``root`` with its declared schema."""
    return spark.read.schema(LANDED[name]).parquet(table_path(root, name))


class Landing:
    """The landed tables of one warehouse folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        apply_defaults(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
