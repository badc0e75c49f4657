"""The invoice store: an append-only version log, a quarantine and the current table.

Layout under one store folder::

    log/write_id=<n>/                     every write of an invoice (never deleted)
    quarantine/write_id=<n>/              rejected replies with their reason and source
    current/version=<v>/bucket=<k>/       latest version per record_key, hashed into buckets
    manifests/<v>.json                    which version of each bucket the current table has

Writes of one id overwrite exactly that id's folder, so a replayed batch changes nothing. An
upsert reads and rewrites only the buckets of the keys it has, into a folder of its own. The new
manifest, renamed into place as the last step, switches readers to them: a run that fails before
that leaves the table as it was. Folders of older versions stay until somebody clears them.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructField, StructType

from wattledger.operators.current import latest_per_key
from wattledger.schemas import INVOICE_COLUMNS, INVOICE_RECORD
from wattledger.session import materialize

# Hash buckets of a new current table. Their number doubles when they hold more rows than this.
FIRST_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000


def bucket_of(key_col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key_col)), F.lit(buckets)).cast("int")


def new_write_id() -> int:
    """An id that no earlier run has used: the time in microseconds."""
    return time.time_ns() // 1000


def write_batch(df: DataFrame, folder: str, write_id: int) -> None:
    """Write one batch's rows to ``folder/write_id=<n>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/write_id={write_id}")


def read_log(spark: SparkSession, store: str) -> DataFrame:
    """The full version log of a store."""
    return spark.read.schema(INVOICE_RECORD).parquet(f"{store}/log")


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def read_manifest(spark: SparkSession, store: str) -> dict:
    """The latest manifest: its ``version``, the number of ``buckets`` and the ``folders`` of those that have rows."""
    files, folder = _file_system(spark, f"{store}/manifests")
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    latest = max((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=None)
    if latest is None:
        return {"version": 0, "buckets": FIRST_BUCKETS, "folders": {}}
    return json.loads(spark.read.text(f"{store}/manifests/{latest}.json", wholetext=True).first()[0])


def _commit(spark: SparkSession, store: str, manifest: dict) -> None:
    """Put a manifest in place by renaming it, so that readers see all of it or nothing."""
    files, draft = _file_system(spark, f"{store}/manifests/_{uuid.uuid4().hex}")
    out = files.create(draft, True)
    out.write(bytearray(json.dumps(manifest).encode()))
    out.close()
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/manifests/{manifest['version']}.json")
    if not files.rename(draft, target):
        raise RuntimeError(f"another run has written version {manifest['version']} of {store}")


def _read_buckets(spark: SparkSession, store: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], INVOICE_RECORD)
    return spark.read.schema(INVOICE_RECORD).parquet(*[f"{store}/{folder}" for folder in folders])


def read_current(spark: SparkSession, store: str) -> DataFrame:
    """The current table of a store (empty when nothing was stored yet)."""
    return _read_buckets(spark, store, list(read_manifest(spark, store)["folders"].values()))


def upsert_current(store: str, rows: DataFrame) -> None:
    """Merge ``rows`` (invoice records) into the current table; the newer write of a key wins.

    Only the buckets that hold a key of ``rows`` are read and rewritten. Merging is a
    per-key maximum, so repeating a batch or merging an older version changes nothing.
    """
    spark = rows.sparkSession
    manifest = read_manifest(spark, store)
    buckets, folders = manifest["buckets"], manifest["folders"]
    incoming = materialize(latest_per_key(rows.select(*INVOICE_COLUMNS)), "incoming")
    touched = {str(r[0]) for r in incoming.select(bucket_of("record_key", buckets)).distinct().collect()}  # a row per bucket
    if not touched:
        return
    merged = latest_per_key(_read_buckets(spark, store, [f for k, f in folders.items() if k in touched]).unionByName(incoming))
    kept = {k: f for k, f in folders.items() if k not in touched}
    version = manifest["version"] + 1
    folder = _write_buckets(store, merged, buckets, version)
    written = spark.read.parquet(f"{store}/{folder}")
    if written.count() > ROWS_PER_BUCKET * len(touched):
        whole = written.select(*INVOICE_COLUMNS).unionByName(_read_buckets(spark, store, list(kept.values())))
        buckets, kept = 2 * buckets, {}
        folder = _write_buckets(store, whole, buckets, version)
        written = spark.read.parquet(f"{store}/{folder}")
    filled = {str(r[0]): f"{folder}/bucket={r[0]}" for r in written.select("bucket").distinct().collect()}
    _commit(spark, store, {"version": version, "buckets": buckets, "folders": kept | filled})


def _write_buckets(store: str, rows: DataFrame, buckets: int, version: int) -> str:
    """Write rows by bucket into a new folder, named relative to the store."""
    folder = f"current/version={version}-{uuid.uuid4().hex[:8]}"
    dealt = rows.withColumn("bucket", bucket_of("record_key", buckets)).repartition("bucket")
    dealt.write.partitionBy("bucket").parquet(f"{store}/{folder}")
    return folder


def write_invoice_json(df: DataFrame, path: str) -> None:
    """Write records as single-line JSON objects with explicit nulls and ISO timestamps."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def read_invoice_json_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read stored records from single-line JSON files named ``*.json`` under ``path``.

    Other files are skipped. A line that cannot be read is set aside rather than failing
    the read; ``invoice_date`` is read as text so an unparsed date never rejects a row.
    Returns ``(records, unreadable)``; ``unreadable`` holds the raw text of skipped lines.
    """
    schema = StructType(INVOICE_RECORD.fields + [StructField("_corrupt_record", StringType())])
    raw = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .json(path)
    )
    raw = materialize(raw, "json-read")
    good = raw.where(F.col("_corrupt_record").isNull()).select(*INVOICE_COLUMNS).withColumn(
        "data_quality_warnings", F.coalesce("data_quality_warnings", F.array().cast("array<string>"))
    )
    bad = raw.where(F.col("_corrupt_record").isNotNull()).select("_corrupt_record")
    return good, bad
