"""Helpers for listing and creating tables in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathomark.sources import files


def list_tables(
    spark: SparkSession, database: str | None = None, like: str = "*"
) -> DataFrame:
    """Return `namespace`, `tableName` and `isTemporary` for tables whose names match `like`."""
    params = {"database": database or spark.catalog.currentDatabase(), "like": like}
    return spark.sql("SHOW TABLES IN IDENTIFIER(:database) LIKE :like", params)


def create_table_as(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Save `df` as a new table, verify that it is registered in the catalog, and read it back.

    Data is written to `path`, or to the warehouse directory by default. Fails without making
    changes if the table or path already exists.
    """
    spark = df.sparkSession
    writer = df.write.format("parquet").mode("errorifexists")
    if path:
        files.require_absent(spark, path)
        writer = writer.option("path", path)
    writer.saveAsTable(name)

    database, _, table = name.rpartition(".")
    if not list_tables(spark, database, like=table).collect():
        raise RuntimeError(f"table {name} was written, but the catalog doesn't list it")
    return spark.table(name)
