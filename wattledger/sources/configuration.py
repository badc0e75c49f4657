"""Runtime configuration files: model, prompt, thresholds and exchange rates, changed without changing code.

A file holds one JSON object. Files are read by Spark, so they may lie in any store the cluster
reads, and a folder with one file per version is read as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.config import DEFAULT_MAX_TOKENS, DEFAULT_PROMPT_VERSION, DEFAULT_TEMPERATURE, ExtractionSettings, ProcessingConfig, Thresholds
from wattledger.functions.payload import is_object, parse_json_strict
from wattledger.functions.text import utrim
from wattledger.operators.conversion import is_rate

# Members of a configuration file.
FILE_SCHEMA = (
    "bedrock_model_id string, temperature double, max_tokens int, prompt_version string, "
    "feature_flags struct<log_raw_bedrock_response: boolean>, "
    "business_thresholds struct<high_value_invoice_usd: double, pue_warning_threshold: double>, "
    "usd_exchange_rates map<string, string>"
)


def read_configuration_files(spark: SparkSession, path: str) -> DataFrame:
    """The settings in effect of each configuration file under ``path``, one row per file.

    Absent settings take their defaults and absent thresholds are null. ``usd_rates`` lists the usable rates by
    currency; comments are left out. Columns that the folder names give (``config_version=3``) go
    along. An empty file, invalid JSON or a missing model id fails the read.
    """
    files = spark.read.text(path, wholetext=True).withColumn("_file", F.input_file_name())
    partitions = [c for c in files.columns if c not in ("value", "_file")]
    doc = files.withColumn("c", F.from_json("value", FILE_SCHEMA))
    valid = F.coalesce(is_object(parse_json_strict(F.col("value"))), F.lit(False))
    fail = lambda text: F.raise_error(F.concat(F.lit(text), F.col("_file"))).cast("string")
    model = F.when(~valid, fail("no JSON object in ")).when(F.coalesce(utrim(F.col("c.bedrock_model_id")), F.lit("")) == "", fail("no model id in "))
    rates = F.filter(F.map_entries("c.usd_exchange_rates"), lambda e: is_rate(e["key"], e["value"]))
    rates = F.transform(rates, lambda e: F.struct(e["key"].alias("currency"), utrim(e["value"]).try_cast("double").alias("usd_rate")))
    return doc.select(
        *partitions,
        model.otherwise(F.col("c.bedrock_model_id")).alias("model_id"),
        F.coalesce("c.temperature", F.lit(DEFAULT_TEMPERATURE)).alias("temperature"),
        F.coalesce("c.max_tokens", F.lit(DEFAULT_MAX_TOKENS)).alias("max_tokens"),
        F.coalesce("c.prompt_version", F.lit(DEFAULT_PROMPT_VERSION)).alias("prompt_version"),
        F.coalesce("c.feature_flags.log_raw_bedrock_response", F.lit(False)).alias("keep_raw_reply"),
        "c.business_thresholds.high_value_invoice_usd",
        F.col("c.business_thresholds.pue_warning_threshold").alias("pue_warning_threshold"),
        F.coalesce(F.array_sort(rates), F.array().cast("array<struct<currency:string,usd_rate:double>>")).alias("usd_rates"),
    )


def read_configuration(spark: SparkSession, path: str) -> ProcessingConfig:
    """The settings of one configuration file, for the jobs that take a configuration path."""
    rows = read_configuration_files(spark, path).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"{path} must hold one configuration file that is not empty")
    found, defaults = rows[0], Thresholds()
    return ProcessingConfig(
        ExtractionSettings(found.model_id, found.temperature, found.max_tokens, found.prompt_version),
        Thresholds(
            defaults.high_value_invoice_usd if found.high_value_invoice_usd is None else found.high_value_invoice_usd,
            defaults.pue_warning if found.pue_warning_threshold is None else found.pue_warning_threshold,
        ),
    )
