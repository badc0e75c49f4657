"""Reading printed invoices of any supplier by a table of labels.

A field is found by what stands before the first colon of a line. Those texts are joined with the
table of labels, so a new supplier or language needs new rows, not new code. Each document gives
one row per line that has a colon, and one for its letterhead; its text itself is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.text import utrim
from wattledger.operators.conversion import broadcast_if_small
from wattledger.operators.extraction import (
    currency_from_symbols,
    printed_amount,
    printed_decimal,
    vendor_address,
    vendor_line,
    with_first_place,
    with_resolved_dates,
)

# A tax rate may follow its label: 'VAT 20%'.
_RATE = r"\s*\d+(?:[.,]\d+)?\s*%\s*$"


def labelled_lines(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, letterhead, lines`` of each document of ``texts`` (``doc_id, text``).

    ``lines`` lists ``line, field, value`` of every line whose label ``labels`` has (``label, field``; case and a
    percentage after the label are ignored), in printed order. Lines without a value are left out.
    Rows of equal ``doc_id`` count as one document.
    """
    number = F.instr("printed", ":")
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct((i + 1).alias("line"), line.alias("printed"))),
        lambda x: x["printed"].contains(":"),
    )
    head = F.struct(F.lit(0).alias("line"), F.split("text", r"\n[ \t\r]*\n", 2)[0].alias("printed"))
    rows = texts.select("doc_id", F.inline(F.concat(F.array(head), F.coalesce(lines, F.array().cast("array<struct<line:int,printed:string>>")))))
    name = F.lower(utrim(F.regexp_replace(F.substring_index("printed", ":", 1), _RATE, "")))
    rows = rows.withColumn("_name", F.when(F.col("line") > 0, name))
    known = labels.groupBy(F.lower(utrim(F.col("label"))).alias("_name")).agg(F.min("field").alias("field"))
    found = rows.join(broadcast_if_small(known), "_name", "left").where("line = 0 OR field IS NOT NULL")
    value = F.when(F.col("line") == 0, F.col("printed")).otherwise(utrim(F.substring("printed", number + 1, F.length("printed"))))
    # A document's labelled lines are fewer than the lines of its text, which one row held before.
    listed = F.array_sort(F.collect_list(F.struct("line", "field", value.alias("value"))))
    return found.groupBy("doc_id").agg(listed.alias("_all")).select(
        "doc_id",
        F.get("_all", F.lit(0))["value"].alias("letterhead"),
        F.filter("_all", lambda x: (x["line"] > 0) & (x["value"] != "")).alias("lines"),
    )


def first_value(field: str) -> Column:
    """The first value printed for ``field`` among ``lines``; null if none."""
    return F.get(F.filter("lines", lambda x: x["field"] == field), F.lit(0))["value"]


def tax_of_lines(net: Column, total: Column) -> Column:
    """Sum of the tax lines above the first total; 0 when net and total are shown without tax; else null.

    A page that is printed twice repeats its lines below the total. Where no tax stands above a total,
    each distinct tax line counts once.
    """
    taxes = F.filter("lines", lambda x: x["field"] == "tax_amount")
    end = F.get(F.filter("lines", lambda x: x["field"] == "total_amount"), F.lit(0))["line"]
    above = F.transform(F.filter(taxes, lambda x: x["line"] < end), lambda x: x["value"])
    counted = F.when(F.size(above) > 0, above).otherwise(F.array_distinct(F.transform(taxes, lambda x: x["value"])))
    summed = F.aggregate(counted, F.lit(0.0), lambda sum_, value: sum_ + F.coalesce(printed_amount(value), F.lit(0.0)))
    return F.when(F.size(taxes) > 0, summed).when(net.isNotNull() & total.isNotNull(), F.lit(0.0))


def read_supplier_invoices(texts: DataFrame, labels: DataFrame, places: DataFrame) -> DataFrame:
    """All fields of each printed invoice of ``texts`` (``doc_id, text``), one row per ``doc_id``.

    The vendor and its city and country come from the letterhead, which ends at the first blank line, so that
    the buyer's address is never taken; without an address, the VAT number's prefix gives the country. The
    currency is that of a symbol or code printed with an amount, else that of the country. Periods
    that span several months are given by their first one. A field that isn't printed is null.
    """
    fields = labelled_lines(texts, labels).select(
        "doc_id", "lines",
        vendor_line(F.col("letterhead")).alias("vendor"),
        vendor_address(F.col("letterhead")).alias("_address"),
        F.upper(F.regexp_extract(first_value("vat_number"), r"^([A-Za-z]{2})", 1)).alias("_vat"),
        first_value("invoice_number").alias("invoice_number"),
        first_value("invoice_date").alias("_date"),
        first_value("period").alias("_period"),
        F.concat_ws(" ", first_value("total_amount"), first_value("net_amount"), first_value("base_rate")).alias("_amounts"),
        printed_amount(first_value("net_amount")).alias("net_amount"),
        printed_amount(first_value("total_amount")).alias("total_amount"),
        printed_amount(first_value("total_volume_kwh")).alias("total_volume_kwh"),
        printed_decimal(first_value("base_rate")).alias("base_rate"),
        printed_decimal(first_value("current_pue")).alias("current_pue"),
        printed_decimal(first_value("pue_cap")).alias("pue_cap"),
    )
    fields = fields.withColumn("tax_amount", tax_of_lines(F.col("net_amount"), F.col("total_amount"))).drop("lines")
    fields = with_resolved_dates(fields, "_date", "_period")
    located = with_first_place(fields, places, "_address")
    countries = places.groupBy(F.col("country_code").alias("_vat")).agg(F.min("country").alias("_country"), F.min("currency").alias("_currency"))
    located = located.join(broadcast_if_small(countries), "_vat", "left")
    code = F.nullif(F.regexp_extract("_amounts", r"(?<!\p{L})([A-Z]{3})(?!\p{L})", 1), F.lit(""))
    place = F.col("place").isNotNull()
    return located.select(
        "doc_id", "vendor", "invoice_number", "invoice_date", "period",
        F.coalesce(currency_from_symbols(F.col("_amounts")), code, "place.currency", "_currency").alias("currency"),
        "net_amount", "tax_amount", "total_amount", "total_volume_kwh", "base_rate", "current_pue", "pue_cap",
        "place.city",
        F.coalesce("place.country", "_country").alias("country"),
        F.when(place, F.col("place.country_code")).when(F.col("_country").isNotNull(), F.col("_vat")).alias("country_code"),
    )
