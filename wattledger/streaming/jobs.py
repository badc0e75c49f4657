"""Structured Streaming forms of the store, cleaning, dashboard, rate and notification jobs.

Every job reads a folder of Parquet files as a stream (files are picked up as they land),
keeps its progress in a checkpoint folder, and writes idempotently: a micro-batch replaces
exactly its own output folder, and merges into the current table are per-key maxima. A
restart with the same checkpoint therefore neither loses nor repeats work, and a replayed
batch changes nothing.

The jobs run with ``trigger(availableNow=True)`` by default, which drains what has landed
and stops; pass ``trigger={"processingTime": "1 minute"}`` to keep a job running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import conversion, dashboard
from wattledger.plans.cleaning import process_batch
from wattledger.schemas import ARRIVAL_EVENT, EXTRACTION_REPLY, FX_RATE_ENTRY, INVOICE_RECORD
from wattledger.session import configure, materialize
from wattledger.sources import store
from wattledger.sources.events import announced_objects


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, schema, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    configure(spark)
    # Ids seen so far are kept for good; on disk they don't fill the executors' memory.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, checkpoint: str, trigger: dict | None) -> None:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_rates(spark: SparkSession, fx_path: str) -> DataFrame:
    """The rate configuration entries, read afresh (once per micro-batch)."""
    return spark.read.schema(FX_RATE_ENTRY).parquet(fx_path)


def stream_upsert_invoices(
    spark: SparkSession, source: str, store_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Maintain the current invoice table from the invoice log arriving as files.

    Each micro-batch is merged into the buckets of the keys it holds; a version replaces
    the stored one only when it is newer (processed_at, then version_id), so late
    corrections are applied and late older versions are ignored.
    """
    stream = _source(spark, INVOICE_RECORD, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: store.upsert_current(store_dir, batch))
    _run(writer, checkpoint, trigger)
    return store.read_current(spark, store_dir)


def stream_process_replies(
    spark: SparkSession, source: str, fx_path: str, store_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Clean model replies as they land: quarantine, invoice log, current table, outcomes.

    The rate configuration is re-read for every micro-batch, so new rates apply to later
    replies only. A reply delivered twice is classified once (state keyed by ``reply_id``).
    """
    stream = _source(spark, EXTRACTION_REPLY, source, max_files_per_trigger).dropDuplicates(["reply_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, read_rates(spark, fx_path), store_dir, batch_id)

    _run(stream.writeStream.foreachBatch(per_batch), checkpoint, trigger)
    return spark.read.parquet(f"{store_dir}/outcomes").select("reply_id", "status", "reason", "record_key")


def stream_refresh_dashboard(
    spark: SparkSession, source: str, store_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """After each micro-batch of stored invoices, recompute the dashboard from the current view.

    Totals are recomputed from the current table rather than accumulated, so a replaced
    version never counts twice.
    """
    stream = _source(spark, INVOICE_RECORD, source, max_files_per_trigger)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        store.upsert_current(store_dir, batch)
        kpis = dashboard.dashboard_kpis(store.read_current(spark, store_dir)).withColumn("batch_id", F.lit(batch_id))
        store.write_batch(kpis, f"{store_dir}/dashboard", batch_id)

    _run(stream.writeStream.foreachBatch(per_batch), checkpoint, trigger)
    history = spark.read.parquet(f"{store_dir}/dashboard")
    latest = history.agg(F.max("batch_id").alias("batch_id"))
    return history.join(latest, "batch_id").drop("batch_id", "write_id")


def stream_convert_current_rates(
    spark: SparkSession, source: str, fx_path: str, out_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Convert each stored version's total with the configuration in force at its processing time.

    Replayed rows are dropped by ``version_id`` in the stream's state; the configuration is
    read once per micro-batch.
    """
    stream = _source(spark, INVOICE_RECORD, source, max_files_per_trigger).dropDuplicates(["version_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        converted = conversion.convert_with_rates_in_force(batch, read_rates(spark, fx_path), "processed_at")
        out = converted.select(
            "version_id", "record_key", "config_version", "fx_status",
            F.col("fx_rate").alias("usd_rate"), F.col("fx_usd_total").alias("total_usd"),
        )
        store.write_batch(out, out_dir, batch_id)

    _run(stream.writeStream.foreachBatch(per_batch), checkpoint, trigger)
    return spark.read.parquet(out_dir).drop("write_id")


def stream_arrival_keys(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Hand each object announced under the raw prefix to processing once per distinct event.

    Redelivered events are dropped by ``event_id`` in the stream's state (no watermark, so a
    late new event is never lost); the file sink commits each micro-batch exactly once.
    """
    stream = _source(spark, ARRIVAL_EVENT, source, max_files_per_trigger).dropDuplicates(["event_id"])
    keys = announced_objects(stream).where(F.col("in_raw_prefix")).select("event_id", "position", "key", "received_at")
    writer = keys.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    _run(writer, checkpoint, trigger)
    return spark.read.parquet(out_dir)


def stream_ingest_documents(
    spark: SparkSession, source: str, files_path: str, fx_path: str, store_dir: str, checkpoint: str,
    places_path: str | None = None, labels_path: str | None = None, max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> DataFrame:
    """Event-driven ingest: each document announced under the raw prefix is extracted, cleaned,
    converted and upserted as its notification arrives.

    Notifications are deduplicated by ``event_id``; each micro-batch looks its objects up in
    the landed-file listing at ``files_path`` and runs the whole ingest job on them. An object
    that is not listed yet is awaited: every later micro-batch looks it up again. Outputs
    go under ``store_dir``, outside the raw prefix, so they can never retrigger the job.
    """
    from wattledger.plans.extraction import ingest_documents
    from wattledger.schemas import LANDED_FILE

    stream = _source(spark, ARRIVAL_EVENT, source, max_files_per_trigger).dropDuplicates(["event_id"])
    announced = announced_objects(stream).where(F.col("in_raw_prefix")).select(
        F.concat(F.lit("s3://"), F.col("bucket"), F.lit("/"), F.col("key")).alias("path")
    )
    places_path = places_path or files_path.rsplit("/", 1)[0] + "/place_aliases.parquet"
    labels_path = labels_path or places_path.rsplit("/", 1)[0] + "/document_labels.parquet"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        files = spark.read.schema(LANDED_FILE).parquet(files_path)
        if batch_id:
            batch = batch.union(spark.read.schema("path string").parquet(f"{store_dir}/awaited/write_id={batch_id - 1}"))
        paths = materialize(batch.distinct(), "announced")
        store.write_batch(paths.join(files.select("path"), "path", "left_anti"), f"{store_dir}/awaited", batch_id)
        wanted = files.join(paths, "path", "left_semi")
        outcome = ingest_documents(
            wanted, read_rates(spark, fx_path), spark.read.parquet(places_path), spark.read.parquet(labels_path), store_dir, batch_id
        )
        store.write_batch(outcome, f"{store_dir}/documents", batch_id)

    _run(announced.writeStream.foreachBatch(per_batch), checkpoint, trigger)
    return spark.read.parquet(f"{store_dir}/documents").drop("write_id")


def stream_ingest_files(
    files: DataFrame, fx_path: str, places_path: str, labels_path: str, store_dir: str, checkpoint: str, trigger: dict | None = None
) -> DataFrame:
    """Ingest landed files as they appear: each is extracted, cleaned, converted and upserted once.

    ``files`` is a stream of new files with their content, as :func:`wattledger.sources.documents.stream_raw_documents`
    gives it. The stream's checkpoint knows which files it has handed over, so a micro-batch reads
    only those that are new, and a restart repeats none. A file that lands again under a new
    name is a new version of its invoice. Returns the outcome of every file.
    """
    from wattledger.plans.extraction import ingest_documents

    spark = files.sparkSession

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        fixed = read_rates(spark, fx_path), spark.read.parquet(places_path), spark.read.parquet(labels_path)
        store.write_batch(ingest_documents(batch, *fixed, store_dir, batch_id), f"{store_dir}/documents", batch_id)

    _run(files.writeStream.foreachBatch(per_batch), checkpoint, trigger)
    return spark.read.parquet(f"{store_dir}/documents").drop("write_id")
