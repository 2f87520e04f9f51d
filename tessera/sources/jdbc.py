"""SQL table sink and source over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_sql_table(df: DataFrame, url: str, table: str, mode: str = "errorifexists",
                    properties: dict | None = None) -> None:
    """Load rows into a SQL table; an existing table is an error unless ``mode`` says otherwise."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def read_sql_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a SQL table back."""
    return spark.read.jdbc(url=url, table=table, properties=properties or {})
