"""Catalog tables and exports: the current invoice table for ad hoc SQL, CSV results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def export_csv(df: DataFrame, path: str) -> None:
    """Save a result as CSV with a header in a new folder; nested values are written as JSON text."""
    flat = df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (ArrayType, MapType, StructType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
    flat.write.option("header", True).csv(path)


def register_invoice_table(
    spark: SparkSession, path: str, table: str = "invoices", database: str = "invoice_db", fmt: str = "parquet"
) -> str:
    """Expose a folder of stored invoices as a typed catalog table ``database.table`` for SQL.

    The table is external: dropping it leaves the files in place. An external table of that name is
    replaced; a managed one holds data of its own, so it is an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    name = f"{database}.{table}"
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is a managed table")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    return name
