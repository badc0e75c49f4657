"""Comparing what landed with what was announced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.sources.documents import route_media_types
from wattledger.sources.events import announced_objects


def reconcile_landing_zone(files: DataFrame, events: DataFrame) -> DataFrame:
    """One row per path that ``files`` lists or an event announces under the raw prefix.

    ``status`` is ``ok``, ``never_announced`` or ``file_missing``. ``announcements`` counts distinct events, as events are
    delivered more than once. ``to_process`` marks supported files that no event will ever bring to the ingest job.
    """
    path = F.concat(F.lit("s3://"), F.col("bucket"), F.lit("/"), F.col("key"))
    announced = announced_objects(events.dropDuplicates(["event_id"])).where("in_raw_prefix AND bucket IS NOT NULL")
    announced = announced.groupBy(path.alias("path")).agg(
        F.count_distinct("event_id").alias("announcements"), F.min("received_at").alias("first_announced_at")
    )
    listed = route_media_types(files).select("path", F.col("status").alias("_routed"))
    both = listed.join(announced, "path", "full_outer")
    status = F.when(F.col("_routed").isNull(), "file_missing").when(F.col("announcements").isNull(), "never_announced").otherwise("ok")
    return both.select(
        "path", status.alias("status"), F.coalesce("announcements", F.lit(0)).cast("bigint").alias("announcements"), "first_announced_at",
        ((status == "never_announced") & (F.col("_routed") == "ok")).alias("to_process"),
    )
