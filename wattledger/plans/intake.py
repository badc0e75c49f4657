"""Intake and store jobs: landed files, requests, notifications, uploads, rates and the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.config import ExtractionSettings, load_config
from wattledger.operators import conversion, current, replies
from wattledger.session import work_path
from wattledger.sources import catalog, documents, events, store
from wattledger.sources.tables import read_table


def scan_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed document with its media type, or why it cannot be sent for extraction."""
    return documents.route_media_types(read_table(spark, data_dir, "invoice_files"))


def build_extraction_requests(
    spark: SparkSession, data_dir: str, settings: ExtractionSettings | None = None
) -> DataFrame:
    """One model request per supported landed document, with the configured parameters."""
    settings = settings or load_config().extraction
    return documents.build_extraction_requests(read_table(spark, data_dir, "invoice_files"), settings)


def decode_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per object announced by each distinct notification, key decoded."""
    return events.decode_arrival_events(read_table(spark, data_dir, "arrival_events"))


def stage_upload_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission and storage key of each browser upload request."""
    return events.stage_upload_manifest(read_table(spark, data_dir, "upload_requests"))


def load_fx_rates(spark: SparkSession, data_dir: str, check_in_use: bool = True) -> DataFrame:
    """The rate dimension: one usable USD rate per currency and version with its validity.

    Fails when the version in force (the latest) has no usable rate.
    """
    entries = read_table(spark, data_dir, "fx_rate_entries")
    if check_in_use:
        conversion.require_usable_rates(entries)
    return conversion.load_fx_rates(entries)


def upsert_invoice_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current invoice table: the latest stored version of each key.

    Writes the current view as a Parquet table and as single-line JSON records with explicit
    nulls, registers a typed catalog table over the Parquet copy, and returns that table.
    The version log itself is only read, never changed.
    """
    out_dir = out_dir or work_path(spark, "current-store")
    view = current.current_view(read_table(spark, data_dir, "invoice_records"))
    view.write.mode("overwrite").parquet(f"{out_dir}/current")
    store.write_invoice_json(spark.read.parquet(f"{out_dir}/current"), f"{out_dir}/current_json")
    name = catalog.register_invoice_table(spark, f"{out_dir}/current")
    return spark.table(name)


def merge_replies_into_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert invoices accepted from model replies into the stored table; the newer write wins.

    Per key, the stored side is the current view of the log and the new side the latest
    accepted reply (latest replied_at, ties to the greatest reply_id). The reply wins when it
    was written at or after the stored version. The accepted replies' cleaned records are
    appended to a log under ``store_dir`` and the current table there is rewritten only in
    the buckets of the affected keys.
    """
    from wattledger.plans.cleaning import analysed_replies, to_log_records

    store_dir = store_dir or work_path(spark, "merge-store")
    log = read_table(spark, data_dir, "invoice_records")
    stored = current.current_view(log)
    analysed = analysed_replies(spark, data_dir)
    accepted = analysed.where(F.col("status") == "accepted")
    newest = current.latest_per_key(accepted, time_col="replied_at", id_col="reply_id")

    # A new store starts with the current view of the log; after that, only affected buckets are rewritten.
    if not store.read_manifest(spark, store_dir)["version"]:
        store.upsert_current(store_dir, stored)
    entries = read_table(spark, data_dir, "fx_rate_entries")
    cleaned = to_log_records(replies.clean_records(analysed, entries))
    write_id = store.new_write_id()
    store.write_batch(cleaned, f"{store_dir}/log", write_id)
    store.upsert_current(store_dir, spark.read.parquet(f"{store_dir}/log/write_id={write_id}"))

    s = stored.select("record_key", "version_id", F.col("processed_at").alias("_s_at"))
    r = newest.select("record_key", "reply_id", F.col("replied_at").alias("_r_at"))
    both = s.join(r, "record_key", "full_outer")
    reply_wins = F.col("_r_at").isNotNull() & (F.col("_s_at").isNull() | (F.col("_r_at") >= F.col("_s_at")))
    return both.select(
        "record_key",
        F.when(reply_wins, "reply").otherwise("store").alias("winner"),
        F.when(~reply_wins, F.col("version_id")).alias("version_id"),
        F.when(reply_wins, F.col("reply_id")).alias("reply_id"),
        F.when(reply_wins, F.col("_r_at")).otherwise(F.col("_s_at")).alias("written_at"),
    )


def read_invoice_json_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """Stored records read back from a folder of single-line JSON files, and the skipped line count."""
    good, bad = store.read_invoice_json_folder(spark, folder)
    return good, bad.count()


# --- SQL statements of the results -------------------------------------------------------------

# Every stored version, as read back from any faithful copy of the log.
ALL_RECORDS_SQL = "SELECT * FROM invoice_records"

# The current table: the latest version per record_key, all columns.
CURRENT_TABLE_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY processed_at DESC, version_id DESC) AS rn
  FROM invoice_records) WHERE rn = 1"""

SCAN_INVOICE_FILES_SQL = """WITH f AS (
  SELECT path, length, CASE WHEN contains(path, '.') THEN lower(regexp_extract(path, '\\.([^.]*)$', 1)) END AS extension
  FROM invoice_files)
SELECT path, extension,
       CASE extension WHEN 'pdf' THEN 'document/pdf' WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg'
                      WHEN 'png' THEN 'image/png' END AS media_type,
       CASE WHEN extension IN ('pdf', 'jpg', 'jpeg', 'png') THEN 'ok' WHEN extension IS NULL THEN 'no_extension'
            ELSE 'unsupported' END AS status,
       length AS size
FROM f"""

STAGE_UPLOAD_MANIFEST_SQL = """WITH r AS (
  SELECT request_id, COALESCE(filename, 'upload.pdf') AS name, COALESCE(content_type, 'application/pdf') AS ctype
  FROM upload_requests)
SELECT request_id,
       ctype IN ('application/pdf', 'image/png', 'image/jpeg')
         OR lower(name) LIKE '%.pdf' OR lower(name) LIKE '%.png' OR lower(name) LIKE '%.jpg' OR lower(name) LIKE '%.jpeg'
         AS admitted,
       'raw/invoices/' || regexp_replace(name, '[^\\pL\\pN._-]', '', 'g') AS key
FROM r"""

LOAD_FX_RATES_SQL = """WITH v AS (
  SELECT config_version, published_at AS valid_from,
         lead(published_at) OVER (ORDER BY published_at, config_version) AS valid_until
  FROM (SELECT DISTINCT config_version, published_at FROM fx_rate_entries)),
r AS (
  SELECT DISTINCT config_version, rate_key AS currency, CAST(trim(rate_value) AS DOUBLE) AS usd_rate
  FROM fx_rate_entries
  WHERE NOT starts_with(rate_key, '_') AND regexp_matches(trim(rate_value), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))
SELECT r.config_version, currency, usd_rate, valid_from, valid_until FROM r JOIN v USING (config_version)
ORDER BY config_version, currency"""
