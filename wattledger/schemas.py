"""Explicit schemas of the stored tables. Readers always pass these; nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The stored invoice record: one row per write of a processed invoice.
INVOICE_RECORD = StructType(
    [
        StructField("version_id", LongType()),
        StructField("record_key", StringType()),
        StructField("vendor", StringType()),
        StructField("invoice_number", StringType()),
        StructField("invoice_date", StringType()),
        StructField("period", StringType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("country_code", StringType()),
        StructField("currency", StringType()),
        StructField("total_amount", DoubleType()),
        StructField("tax_amount", DoubleType()),
        StructField("usd_rate", DoubleType()),
        StructField("total_amount_usd", DoubleType()),
        StructField("total_volume_kwh", DoubleType()),
        StructField("base_rate", DoubleType()),
        StructField("current_pue", DoubleType()),
        StructField("pue_cap", DoubleType()),
        StructField("processed_at", TimestampType()),
        StructField("source_file", StringType()),
        StructField("pipeline_version", StringType()),
        StructField("processing_duration_ms", IntegerType()),
        StructField("model_used", StringType()),
        StructField("data_quality_warnings", ArrayType(StringType())),
        StructField("extra_fields", StringType()),
    ]
)

INVOICE_COLUMNS = [f.name for f in INVOICE_RECORD.fields]

EXTRACTION_REPLY = StructType(
    [
        StructField("reply_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("source_file", StringType()),
        StructField("prompt_version", StringType()),
        StructField("model_used", StringType()),
        StructField("replied_at", TimestampType()),
        StructField("duration_ms", IntegerType()),
        StructField("envelope", StringType()),
    ]
)

LANDED_FILE = StructType(
    [
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

_S3_RECORD = StructType(
    [
        StructField("event_name", StringType()),
        StructField(
            "s3",
            StructType(
                [
                    StructField("bucket", StructType([StructField("name", StringType())])),
                    StructField(
                        "object",
                        StructType([StructField("key", StringType()), StructField("size", LongType())]),
                    ),
                ]
            ),
        ),
    ]
)

ARRIVAL_EVENT = StructType(
    [
        StructField("event_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("records", ArrayType(_S3_RECORD)),
    ]
)

FX_RATE_ENTRY = StructType(
    [
        StructField("config_version", IntegerType()),
        StructField("published_at", TimestampType()),
        StructField("rate_key", StringType()),
        StructField("rate_value", StringType()),
    ]
)
