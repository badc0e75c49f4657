"""Reply cleaning jobs, each runnable as ``job(spark, data_dir)``.

The step jobs expose one stage of the cleaning chain each (unwrap, isolate, parse, coerce,
normalise, check). ``process_extraction_replies`` is the whole job: it classifies every
reply, writes rejected replies to a quarantine, appends the cleaned, converted records of
accepted replies to the invoice log, upserts them into the current table and counts the
outcomes per batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import line_items, replies
from wattledger.schemas import INVOICE_COLUMNS
from wattledger.session import checkpoint_root, materialize, work_path
from wattledger.sources import store
from wattledger.sources.tables import read_table


def parsed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrapped, isolated and parsed replies, saved once in the checkpoint folder."""
    return materialize(replies.parse_replies(read_table(spark, data_dir, "extraction_replies")), "parsed-replies")


def analysed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully cleaned and classified replies, saved once in the checkpoint folder."""
    return materialize(replies.classify(parsed_replies(spark, data_dir)), "analysed-replies")


def _parsed_ok(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned replies whose payload parsed to an object."""
    return replies.clean_payloads(parsed_replies(spark, data_dir).where(F.col("outcome") == "ok"))


def unwrap_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply text of each envelope, or why the envelope has an unexpected shape."""
    out = replies.unwrap(read_table(spark, data_dir, "extraction_replies"))
    return out.select("reply_id", "text", F.col("unwrap_error").alias("error"))


def isolate_reply_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON candidate cut out of each reply text (replies without text give no row)."""
    return parsed_replies(spark, data_dir).where(F.col("unwrap_error").isNull()).select("reply_id", "method", "candidate")


def parse_reply_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse outcome of each candidate, with missing expected keys and unknown keys."""
    parsed = parsed_replies(spark, data_dir).where(F.col("unwrap_error").isNull())
    return replies.key_report(parsed).select("reply_id", "outcome", "missing_keys", "unknown_keys")


def coerce_amount_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six numeric fields as non-negative numbers, with a code per failed field."""
    parsed = parsed_replies(spark, data_dir).where(F.col("outcome") == "ok")
    out = replies.coerce_numbers(replies.extract_members(parsed))
    return out.select(
        "reply_id", "total_amount", "tax_amount", "total_volume_kwh", "base_rate", "current_pue", "pue_cap",
        F.col("number_codes").alias("warning_codes"),
    )


def null_impossible_pue(spark: SparkSession, data_dir: str) -> DataFrame:
    """PUE and cap below 1.0 blanked out, with a warning for each."""
    return _parsed_ok(spark, data_dir).select(
        "reply_id", "current_pue", "pue_cap", F.col("pue_codes").alias("warning_codes")
    )


def normalise_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed invoice dates as ISO dates, or the raw text with a warning."""
    return _parsed_ok(spark, data_dir).select("reply_id", "invoice_date", F.col("date_warning").alias("warning"))


def normalise_billing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Printed billing periods as year-month text, or the raw text with a warning."""
    return _parsed_ok(spark, data_dir).select("reply_id", "period", F.col("period_warning").alias("warning"))


def clean_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six text fields trimmed, empty as null, currency and country code upper-cased."""
    return _parsed_ok(spark, data_dir).select("reply_id", *replies.TEXT_FIELDS)


def split_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or rejected by the four required fields, listing every missing one."""
    return _parsed_ok(spark, data_dir).select("reply_id", "accepted", "missing_fields")


def summarise_batch_outcomes(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Per processing batch: replies, accepted and rejected per reason, and whether it failed.

    With ``fail_on_error`` the job raises after every reply was classified, when any was rejected.
    """
    summary = replies.summarise_batches(analysed_replies(spark, data_dir))
    if fail_on_error and summary.where("failed").limit(1).count():
        raise RuntimeError("at least one batch had rejected replies")
    return summary


def list_documents_to_retry(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Documents that no extraction has read successfully yet, with the last raw reply.

    Every rejected reply is kept in the quarantine under ``store_dir``, or under a new folder in
    the session's checkpoint folder.
    """
    analysed = analysed_replies(spark, data_dir)
    quarantine_rejected(analysed, store_dir or work_path(spark, "reply-store"), store.new_write_id())
    return replies.documents_to_retry(analysed)


def collect_reply_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered warning codes each accepted invoice carries into the store."""
    entries = read_table(spark, data_dir, "fx_rate_entries")
    return replies.clean_records(analysed_replies(spark, data_dir), entries).select("reply_id", "warning_codes")


def clean_reply_records(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The cleaned, converted invoice record of every accepted reply, appended to the invoice log.

    The log lies under ``store_dir``, or under a new folder in the session's checkpoint folder.
    """
    entries = read_table(spark, data_dir, "fx_rate_entries")
    cleaned = materialize(replies.clean_records(analysed_replies(spark, data_dir), entries), "cleaned-replies")
    store.write_batch(to_log_records(cleaned), f"{store_dir or work_path(spark, 'reply-log')}/log", store.new_write_id())
    return cleaned


def compare_extraction_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance, clean results, tokens and duration of each model and prompt version."""
    analysed = analysed_replies(spark, data_dir)
    raw = read_table(spark, data_dir, "extraction_replies")
    return replies.compare_models(raw, analysed, replies.clean_records(analysed, read_table(spark, data_dir, "fx_rate_entries")))


def unnest_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line item of each reply that carries a line item list."""
    return line_items.unnest_line_items(parsed_replies(spark, data_dir))


def reconcile_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line totals against subtotal, and subtotal plus tax against total, within 0.50."""
    return line_items.reconcile_line_items(parsed_replies(spark, data_dir))


# --- the whole job ------------------------------------------------------------------------------------------


@dataclass
class ProcessResult:
    outcomes: DataFrame
    summary: DataFrame
    store: str


def to_log_records(cleaned: DataFrame) -> DataFrame:
    """Cleaned reply records in the layout of the invoice log; the write id is the reply id."""
    return cleaned.select(
        F.col("reply_id").alias("version_id"),
        *[c for c in INVOICE_COLUMNS if c not in ("version_id", "data_quality_warnings")],
        F.col("warning_codes").alias("data_quality_warnings"),
    ).select(*INVOICE_COLUMNS)


def quarantine_rejected(analysed: DataFrame, store_dir: str, write_id: int) -> None:
    """Keep rejected replies with their reason and the raw reply."""
    rejected = analysed.where(F.col("status") == "rejected").select(
        "reply_id", "batch_id", "source_file", "reason", "unwrap_error", "outcome", "missing_fields", "candidate", "envelope"
    )
    store.write_batch(rejected, f"{store_dir}/quarantine", write_id)


def process_batch(
    batch: DataFrame, fx_entries: DataFrame, store_dir: str, write_id: int, fail_on_error: bool = False
) -> ProcessResult:
    """Clean one batch of replies into ``store_dir``: quarantine, log, current table, outcomes.

    The parsed and the analysed batch are each saved once, so the model replies are parsed
    once although several outputs are written from them. Every write replaces that batch's earlier
    attempt, so rerunning a batch after a failure leaves the same store.
    """
    checkpoint_root(batch.sparkSession)
    parsed = materialize(replies.parse_replies(batch), "parsed-replies")
    analysed = materialize(replies.classify(parsed), "analysed-replies")
    outcome_rows = replies.outcomes(analysed)
    store.write_batch(outcome_rows, f"{store_dir}/outcomes", write_id)
    quarantine_rejected(analysed, store_dir, write_id)
    cleaned = replies.clean_records(analysed, fx_entries)
    log_rows = to_log_records(cleaned)
    store.write_batch(log_rows, f"{store_dir}/log", write_id)
    store.upsert_current(store_dir, batch.sparkSession.read.parquet(f"{store_dir}/log/write_id={write_id}"))
    summary = replies.summarise_batches(analysed)
    store.write_batch(summary, f"{store_dir}/batch_summary", write_id)
    if fail_on_error and summary.where("failed").limit(1).count():
        raise RuntimeError(f"write {write_id}: rejected replies were quarantined under {store_dir}/quarantine")
    spark = batch.sparkSession
    return ProcessResult(
        outcomes=spark.read.parquet(f"{store_dir}/outcomes/write_id={write_id}"),
        summary=spark.read.parquet(f"{store_dir}/batch_summary/write_id={write_id}"),
        store=store_dir,
    )


def process_extraction_replies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, fail_on_error: bool = False
) -> DataFrame:
    """Whole cleaning job over all replies: status, reason and storage key of every reply.

    Writes the quarantine, the invoice log and the current table under ``store_dir`` (a new
    folder under the session's checkpoint folder when not given). Each run adds to what earlier
    runs wrote there. With ``fail_on_error`` it raises after all rows when any was rejected.
    """
    store_dir = store_dir or work_path(spark, "reply-store")
    batch = read_table(spark, data_dir, "extraction_replies")
    entries = read_table(spark, data_dir, "fx_rate_entries")
    return process_batch(batch, entries, store_dir, store.new_write_id(), fail_on_error).outcomes.select("reply_id", "status", "reason", "record_key")
