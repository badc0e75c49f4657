"""Landed documents: listing, media-type routing and extraction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.config import ExtractionSettings

# Supported extensions and what they are sent as: extension -> (media type, block type, format).
MEDIA_TYPES = {
    "pdf": ("document/pdf", "document", "pdf"),
    "jpg": ("image/jpeg", "image", "jpeg"),
    "jpeg": ("image/jpeg", "image", "jpeg"),
    "png": ("image/png", "image", "png"),
}


_FILE_COLUMNS = ["path", "modificationTime AS modification_time", "length", "content"]


def scan_raw_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` with its bytes, as ``path, modification_time, length, content``.

    The binary file source skips names starting with '_' or '.'; compare with
    a listing of the landing folder when those must be accounted for.
    """
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).selectExpr(*_FILE_COLUMNS)


def stream_raw_documents(spark: SparkSession, path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The files under ``path`` as a stream, each once, in the columns of :func:`scan_raw_documents`."""
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
    reader = reader.option("recursiveFileLookup", True).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).selectExpr(*_FILE_COLUMNS)


def _lookup(index: int):
    pairs = []
    for ext, values in MEDIA_TYPES.items():
        pairs += [F.lit(ext), F.lit(values[index])]
    return F.create_map(*pairs)


def extension(path_col="path"):
    """Lower-cased text after the last '.' of the path; null when there is none."""
    p = F.col(path_col)
    return F.when(p.contains("."), F.lower(F.substring_index(p, ".", -1)))


def route_media_types(files: DataFrame) -> DataFrame:
    """Every landed file with its extension, media type, routing status and size."""
    ext = extension()
    media = F.element_at(_lookup(0), ext)
    status = F.when(media.isNotNull(), "ok").when(ext.isNull(), "no_extension").otherwise("unsupported")
    return files.select(
        "path", ext.alias("extension"), media.alias("media_type"), status.alias("status"), F.col("length").alias("size")
    )


def build_extraction_requests(files: DataFrame, settings: ExtractionSettings, *carried: str) -> DataFrame:
    """One model request per supported document: block kind, format and generation parameters.

    ``carried`` names columns of ``files`` that go along, such as the content to send.
    """
    ext = extension()
    supported = files.where(ext.isin(*MEDIA_TYPES))
    return supported.select(
        "path",
        F.element_at(_lookup(1), ext).alias("block_type"),
        F.element_at(_lookup(2), ext).alias("format"),
        F.lit(settings.effective_prompt_version).alias("prompt_version"),
        F.lit(float(settings.temperature)).alias("temperature"),
        F.lit(int(settings.max_tokens)).cast("int").alias("max_tokens"),
        F.octet_length("content").cast("bigint").alias("content_bytes"),
        *carried,
    )
