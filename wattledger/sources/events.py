"""Object-created notifications and browser upload requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.text import url_form_decode

RAW_PREFIX = "raw/invoices/"

# Content types admitted by the upload form (compared exactly) and file name endings (any case).
ADMITTED_CONTENT_TYPES = ("application/pdf", "image/png", "image/jpeg")
ADMITTED_ENDINGS = (".pdf", ".png", ".jpg", ".jpeg")
DEFAULT_FILENAME = "upload.pdf"
DEFAULT_CONTENT_TYPE = "application/pdf"


def announced_objects(events: DataFrame) -> DataFrame:
    """One row per record of each event: position, bucket, raw and decoded key, prefix flag.

    Null or empty record lists give no rows.
    """
    exploded = events.select("event_id", "received_at", F.posexplode("records").alias("position", "r"))
    key = url_form_decode(F.col("r.s3.object.key"))
    return exploded.select(
        "event_id",
        F.col("position").cast("int").alias("position"),
        "received_at",
        F.col("r.s3.bucket.name").alias("bucket"),
        F.col("r.s3.object.key").alias("raw_key"),
        key.alias("key"),
        key.startswith(RAW_PREFIX).alias("in_raw_prefix"),
    )


def decode_arrival_events(events: DataFrame) -> DataFrame:
    """Announced objects of each distinct event (a redelivered event counts once).

    Redelivered copies are dropped by a hash aggregate on ``event_id`` with map-side
    combining, so an event delivered many times costs one partial row per map task.
    """
    distinct = events.dropDuplicates(["event_id"])
    return announced_objects(distinct).drop("received_at")


def stage_upload_manifest(requests: DataFrame) -> DataFrame:
    """Which upload requests are admitted and the object key each file is stored under."""
    name = F.coalesce(F.col("filename"), F.lit(DEFAULT_FILENAME))
    ctype = F.coalesce(F.col("content_type"), F.lit(DEFAULT_CONTENT_TYPE))
    lower = F.lower(name)
    by_ending = F.lit(False)
    for ending in ADMITTED_ENDINGS:
        by_ending = by_ending | lower.endswith(ending)
    admitted = ctype.isin(*ADMITTED_CONTENT_TYPES) | by_ending
    safe = F.regexp_replace(name, r"[^\p{L}\p{N}._-]", "")
    return requests.select("request_id", admitted.alias("admitted"), F.concat(F.lit(RAW_PREFIX), safe).alias("key"))
