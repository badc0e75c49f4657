"""Printed amounts, dates and billing periods, and the values they must become."""

import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wattledger.functions.dates import normalise_date, normalise_period
from wattledger.functions.payload import restore_nonfinite
from wattledger.operators import replies
from wattledger.operators.conversion import convert_with_latest_rates
from wattledger.schemas import EXTRACTION_REPLY

# A member of a reply as JSON, its value, and its warning code.
AMOUNTS = [
    ("null", None, None),
    ("12.5", 12.5, None),
    ("0", 0.0, None),
    ("-3", None, "NEGATIVE"),
    ("true", None, "NUM_BOOL"),
    ("false", None, "NUM_BOOL"),
    ("[1]", None, "NUM_TYPE"),
    ('{"a": 1}', None, "NUM_TYPE"),
    ('"1.250,00 €"', 1250.0, None),
    ('"12.345.678,90"', 12345678.9, None),
    ('"1250,00"', 125000.0, None),
    ('"$1,250.00"', 1250.0, None),
    ('"CHF 1\'250.00"', 1250.0, None),
    ('"(500)"', 500.0, None),
    ('"-500"', None, "NEGATIVE"),
    ('" 7 "', 7.0, None),
    ('".5"', 0.5, None),
    ('"5."', 5.0, None),
    ('"n/a"', None, "NUM_EMPTY"),
    ('""', None, "NUM_EMPTY"),
    ('"-"', None, "NUM_EMPTY"),
    ('"."', None, "NUM_INVALID"),
    ('"1.2.3"', None, "NUM_INVALID"),
    ('"5-"', None, "NUM_INVALID"),
]

DATES = [
    (None, None, None),
    ("  ", None, None),
    ("2024-13-45", "2024-13-45", None),
    ("2024-3-4", "2024-03-04", None),
    ("03/04/2024", "2024-04-03", None),
    ("12/25/2024", "2024-12-25", None),
    ("03-04-2024", "2024-04-03", None),
    ("31.10.2024", "2024-10-31", None),
    ("October 31, 2024", "2024-10-31", None),
    ("31  october 2024", "2024-10-31", None),
    ("Oct 3, 2024", "2024-10-03", None),
    ("3 OCT 2024", "2024-10-03", None),
    ("2024/3/4", "2024-03-04", None),
    ("03/04/69", "1969-04-03", None),
    ("03/04/68", "2068-04-03", None),
    ("12/25/24", "2024-12-25", None),
    ("30.02.2024", "30.02.2024", "DATE_UNPARSED"),
    (" 31. Oktober 2024 ", "31. Oktober 2024", "DATE_UNPARSED"),
]

PERIODS = [
    (None, None, None),
    ("", None, None),
    ("2024-13", "2024-13", None),
    ("2024-10-31", "2024-10", None),
    ("2024-3", "2024-03", None),
    ("March 2024", "2024-03", None),
    ("mar  2024", "2024-03", None),
    ("3/2024", "2024-03", None),
    ("03-2024", "2024-03", None),
    ("13/2024", "13/2024", "PERIOD_UNPARSED"),
    ("Q3 2024", "Q3 2024", "PERIOD_UNPARSED"),
    ("mars 2024", "mars 2024", "PERIOD_UNPARSED"),
]


def parsed_amounts(spark, members):
    """Made-up replies that hold nothing but a total amount, parsed."""
    rows = [{"reply_id": i, "envelope": json.dumps({"output": {"message": {"content": [{"text": f'{{"total_amount": {x}}}'}]}}})} for i, x in enumerate(members)]
    nullable = StructType([StructField(f.name, f.dataType) for f in EXTRACTION_REPLY])
    return replies.parse_replies(spark.createDataFrame(rows, nullable))


def test_amounts(spark):
    parsed = parsed_amounts(spark, [x for x, _, _ in AMOUNTS])
    found = {r.reply_id: r for r in replies.coerce_numbers(replies.extract_members(parsed)).select("reply_id", "total_amount", "number_codes").collect()}
    for i, (text, value, code) in enumerate(AMOUNTS):
        assert (found[i].total_amount, found[i].number_codes) == (value, [code] if code else []), text


def test_not_a_number_stays(spark):
    parsed = parsed_amounts(spark, ["NaN"])
    assert math.isnan(replies.coerce_numbers(replies.extract_members(parsed)).first().total_amount)


def test_nested_numbers_that_are_not_finite_are_stored_as_written(spark):
    parsed = parsed_amounts(spark, ['1, "city": {"a": NaN}, "odd": -Infinity'])
    row = replies.clean_text_fields(replies.extract_members(parsed)).select("city", restore_nonfinite(F.to_json("payload")).alias("all")).first()
    assert row.city == '{"a":NaN}' and '"odd":-Infinity' in row.all


def test_conversion_with_the_latest_rates(spark):
    entries = [(1, "2024-01-01", "GBP", "0.8"), (2, "2024-02-01", "EUR", " 0.5 "), (2, "2024-02-01", "XXX", "0"), (2, "2024-02-01", "_note", "1")]
    entries = spark.createDataFrame(entries, "config_version int, day string, rate_key string, rate_value string").withColumn("published_at", F.to_timestamp("day"))
    rows = [("EUR", 10.0), (None, 10.0), ("EUR", None), ("GBP", 10.0), ("XXX", 10.0), ("_note", 10.0)]
    found = convert_with_latest_rates(spark.createDataFrame(rows, "currency string, total_amount double"), entries).collect()
    assert {(r.currency, r.total_amount, r.fx_status, r.total_amount_usd) for r in found} == {
        ("EUR", 10.0, "OK", 20.0), (None, 10.0, "FX_NO_CURRENCY", None), ("EUR", None, "FX_NO_CURRENCY", None),
        ("GBP", 10.0, "FX_UNKNOWN", None), ("XXX", 10.0, "FX_BAD_RATE", None), ("_note", 10.0, "FX_UNKNOWN", None),
    }


@pytest.mark.parametrize(("table", "rule"),[(DATES, normalise_date), (PERIODS, normalise_period)])
def test_dates_and_periods(spark, table, rule):
    rows = spark.createDataFrame([(i, x) for i, (x, _, _) in enumerate(table)], "i int, x string")
    found = {r.i: r.r for r in rows.select("i", rule(F.col("x")).alias("r")).collect()}
    for i, (text, value, code) in enumerate(table):
        assert (found[i].value, found[i].code) == (value, code), text
