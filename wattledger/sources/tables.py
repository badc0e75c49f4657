"""Reading the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattledger import schemas
from wattledger.session import configure

# Explicit schemas for the tables whose layout the jobs depend on.
TABLE_SCHEMAS = {
    "invoice_records": schemas.INVOICE_RECORD,
    "extraction_replies": schemas.EXTRACTION_REPLY,
    "invoice_files": schemas.LANDED_FILE,
    "arrival_events": schemas.ARRIVAL_EVENT,
    "fx_rate_entries": schemas.FX_RATE_ENTRY,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (with its declared schema when it has one)."""
    configure(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
