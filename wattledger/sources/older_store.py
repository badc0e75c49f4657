"""Reading invoice records that earlier versions of the pipeline stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.schemas import INVOICE_COLUMNS, INVOICE_RECORD
from wattledger.session import materialize

# Former names of today's columns.
RENAMED = {"bedrock_model_used": "model_used"}


def read_older_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(records, unreadable)`` of the single-line JSON objects under ``path``.

    ``records`` has today's columns, each filled from whichever of its names a record uses, and
    ``extra_keys``, the sorted names of members that are no columns; ``extra_fields`` keeps those members as one JSON
    object. ``unreadable`` has the text of every other line that isn't blank.
    """
    formats = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}
    kinds = {f.name: f.dataType.simpleString() for f in INVOICE_RECORD.fields}
    schema = ", ".join(f"{name} {kind}" for name, kind in [*kinds.items(), *((old, kinds[new]) for old, new in RENAMED.items())])
    lines = spark.read.option("recursiveFileLookup", True).text(path).where(F.trim("value") != "")
    lines = lines.withColumn("members", F.from_json("value", "map<string, variant>")).withColumn("r", F.from_json("value", schema, formats))
    lines = materialize(lines.withColumn("extra", F.map_filter("members", lambda k, _: ~k.isin(*INVOICE_COLUMNS, *RENAMED))), "older-records")
    former = {new: F.col(f"r.{old}") for old, new in RENAMED.items()}
    columns = {c: F.coalesce(F.col(f"r.{c}"), former[c]) if c in former else F.col(f"r.{c}") for c in INVOICE_COLUMNS}
    columns["data_quality_warnings"] = F.coalesce("r.data_quality_warnings", F.array().cast("array<string>"))
    columns["extra_fields"] = F.coalesce("r.extra_fields", F.when(F.size("extra") > 0, F.to_json("extra")))
    readable = F.col("r.record_key").isNotNull()
    records = lines.where(readable).select(*[c.alias(name) for name, c in columns.items()], F.array_sort(F.map_keys("extra")).alias("extra_keys"))
    return records, lines.where(~readable | F.col("r").isNull()).select("value")


def migrate_older_store(spark: SparkSession, path: str, store_dir: str) -> tuple[DataFrame, int]:
    """Write the newest older record of each key as the current invoice table of ``store_dir``.

    Returns the migrated records and the number of lines that could not be read.
    """
    from wattledger.operators.current import latest_per_key
    from wattledger.sources.store import upsert_current

    records, unreadable = read_older_records(spark, path)
    newest = latest_per_key(records)
    upsert_current(store_dir, newest.select(*INVOICE_COLUMNS))
    return newest, unreadable.count()
