"""Document text extraction jobs and the whole ingest job, each runnable as ``job(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.config import ExtractionSettings, load_config
from wattledger.operators import extraction, inference, landing, supplier_invoices
from wattledger.plans.cleaning import process_batch
from wattledger.session import materialize, spread_rows, work_path
from wattledger.sources import documents
from wattledger.sources.configuration import read_configuration
from wattledger.sources.store import new_write_id
from wattledger.sources.tables import read_table


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_rows(read_table(spark, data_dir, "invoice_texts"))


def extract_energy_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy invoice fields read from document text by multilingual labels, without a model."""
    return extraction.extract_energy_fields(_texts(spark, data_dir))


def infer_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing currency of each document from symbols, else from the first country named."""
    return extraction.infer_currency(_texts(spark, data_dir), read_table(spark, data_dir, "place_aliases"))


def infer_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-centre city, country and ISO code from the vendor address or the VAT number."""
    return extraction.infer_location(_texts(spark, data_dir), read_table(spark, data_dir, "place_aliases"))


def resolve_document_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed invoice dates and periods in four languages as ISO dates and year-months."""
    return extraction.resolve_document_dates(_texts(spark, data_dir))


def default_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tax: sum of its tax lines, 0 with net and total but no tax, else null."""
    return extraction.document_tax(_texts(spark, data_dir))


def extract_general_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header of general invoices: id, seller, dates, subtotal, total, purchase order number."""
    return extraction.general_fields(_texts(spark, data_dir)).drop("text")


def derive_due_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Due date of each general invoice: printed, or invoice date plus the net days of its terms."""
    return extraction.derive_due_dates(extraction.general_fields(_texts(spark, data_dir)))


def classify_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """PAID, UNPAID or OVERDUE of each document from stamps and keywords, or null."""
    return extraction.classify_payment_status(_texts(spark, data_dir))


def complete_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items read from general invoice text, with quantities and unit prices completed."""
    return extraction.complete_line_items(extraction.general_fields(_texts(spark, data_dir)))


def _settings(spark: SparkSession, config_path: str | None) -> ExtractionSettings:
    return (read_configuration(spark, config_path) if config_path else load_config()).extraction


def batch_extract_fields(
    spark: SparkSession, data_dir: str, extractor_factory: Callable[[], object] = inference.PdfTextLayerExtractor,
    parallelism: int | None = None, config_path: str | None = None,
) -> DataFrame:
    """Run the extraction model once per supported landed document, with timing and per-row errors."""
    files = read_table(spark, data_dir, "invoice_files")
    settings = _settings(spark, config_path)
    requests = documents.build_extraction_requests(files, settings, "content")
    return inference.batch_extract(requests, extractor_factory, parallelism)


def _envelope(text: F.Column) -> F.Column:
    """A reply text wrapped in the envelope shape model replies come in."""
    return F.to_json(
        F.struct(F.struct(F.struct(F.array(F.struct(text.alias("text"))).alias("content")).alias("message")).alias("output"))
    )


def ingest_documents(
    files: DataFrame, fx_entries: DataFrame, places: DataFrame, labels: DataFrame, store_dir: str, batch_id: int,
    extractor_factory: Callable[[], object] = inference.PdfTextLayerExtractor, parallelism: int | None = None,
    config_path: str | None = None,
) -> DataFrame:
    """Route, extract, clean, validate, convert and store a batch of landed documents.

    With the default text-layer extractor the document text is read into a reply by the table
    of ``labels``; any other extractor's reply text is used as it is. Extraction runs
    once: its output is saved before the cleaning job branches into its writes.
    """
    spark = files.sparkSession
    settings = _settings(spark, config_path)
    requests = documents.build_extraction_requests(files, settings, "content")
    extracted = materialize(inference.batch_extract(requests, extractor_factory, parallelism), "extracted")
    keyed = extracted.join(files.select("path", "modification_time"), "path").withColumn("doc_id", F.xxhash64("path", "modification_time"))
    if extractor_factory is inference.PdfTextLayerExtractor:
        texts = keyed.where(F.col("reply_text").isNotNull()).select("doc_id", F.col("reply_text").alias("text"))
        fields = supplier_invoices.read_supplier_invoices(texts, labels, places)
        reply_text = fields.select("doc_id", extraction.to_reply_json(fields, F.col("currency")).alias("_reply"))
        keyed = keyed.join(reply_text, "doc_id", "left").withColumn("reply_text", F.col("_reply")).drop("_reply")
    replies = keyed.select(
        F.col("doc_id").alias("reply_id"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.col("path").alias("source_file"),
        F.lit(settings.effective_prompt_version).alias("prompt_version"),
        "model_used",
        F.current_timestamp().alias("replied_at"),
        "duration_ms",
        F.when(F.col("error").isNull() & F.col("reply_text").isNotNull(), _envelope(F.col("reply_text")))
        .otherwise(F.to_json(F.struct(F.coalesce("error", F.lit("no reply")).alias("error"))))
        .alias("envelope"),
    )
    result = process_batch(replies, fx_entries, store_dir, batch_id)
    routed = documents.route_media_types(files).select("path", "status")
    out = result.outcomes.join(replies.select(F.col("reply_id"), F.col("source_file").alias("path")), "reply_id")
    return routed.join(out.withColumnRenamed("status", "extraction_status"), "path", "left").select(
        "path",
        F.when(F.col("status") != "ok", F.col("status")).otherwise(F.col("extraction_status")).alias("status"),
        "reason", "record_key",
    )


def _ingest_table(spark: SparkSession, data_dir: str, table: str, store_dir: str | None, config_path: str | None) -> DataFrame:
    fixed = [read_table(spark, data_dir, name) for name in ("fx_rate_entries", "place_aliases", "document_labels")]
    store_dir = store_dir or work_path(spark, "ingest-store")
    return ingest_documents(read_table(spark, data_dir, table), *fixed, store_dir, new_write_id(), config_path=config_path)


def ingest_invoice_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, config_path: str | None = None
) -> DataFrame:
    """Whole job over the listed documents: one outcome row per landed file."""
    return _ingest_table(spark, data_dir, "invoice_files", store_dir, config_path)


def ingest_landed_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, config_path: str | None = None
) -> DataFrame:
    """Whole job over documents with a text layer: PDFs are read by printed labels and stored as invoices."""
    return _ingest_table(spark, data_dir, "landed_documents", store_dir, config_path)


def read_supplier_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fields of new suppliers' printed invoices, found by the table of labels."""
    texts = spread_rows(read_table(spark, data_dir, "supplier_texts"))
    labels, places = (read_table(spark, data_dir, name) for name in ("document_labels", "place_aliases"))
    return supplier_invoices.read_supplier_invoices(texts, labels, places)


def reconcile_landing_zone(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Compare landed files with the notifications received, and ingest the files that none announced."""
    files = read_table(spark, data_dir, "invoice_files")
    found = materialize(landing.reconcile_landing_zone(files, read_table(spark, data_dir, "arrival_events")), "landing-zone")
    fixed = [read_table(spark, data_dir, name) for name in ("fx_rate_entries", "place_aliases", "document_labels")]
    missed = files.join(found.where("to_process").select("path"), "path", "left_semi")
    ingest_documents(missed, *fixed, store_dir or work_path(spark, "ingest-store"), new_write_id())
    return found
