"""Loading the shop's tables from a data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.collections import read_table


class Shop:
    """The three document collections and the API response log, each opened on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir

    @cached_property
    def users(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "user_docs")

    @cached_property
    def products(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "product_docs")

    @cached_property
    def lines(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "purchase_docs")

    @cached_property
    def bodies(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "api_bodies")

    @cached_property
    def overlapping_bodies(self) -> DataFrame:
        return read_table(self._spark, self._data_dir, "poll_bodies")


def load_shop(spark: SparkSession, data_dir: str) -> Shop:
    return Shop(spark, data_dir)
