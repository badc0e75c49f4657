"""Coercion of reply members that should hold amounts, volumes, rates or PUE values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.payload import number_value
from wattledger.functions.text import utrim

# The six numeric members of an energy reply, in the order their warnings are listed.
NUMERIC_FIELDS = ("total_amount", "tax_amount", "total_volume_kwh", "base_rate", "current_pue", "pue_cap")

# European grouping such as 1.250,00: a dot before three digits, a comma before two.
_EUROPEAN = r"\d\.\d{3},\d{2}"
_DECIMAL = r"^-?(\d+\.?\d*|\.\d+)$"


def number_text(x: Column, k: Column) -> Column:
    """The trimmed text of a VARIANT member of JSON kind ``k``; null unless it is a JSON string.

    Members that are already numbers skip the text clean-up entirely.
    """
    return F.when(k == "string", utrim(F.try_variant_get(x, "$", "string")))


def number_digits(text: Column) -> Column:
    """A printed amount reduced to digits, '.' and '-' (European grouping rewritten first)."""
    plain = F.when(text.rlike(_EUROPEAN), F.translate(F.regexp_replace(text, r"\.", ""), ",", ".")).otherwise(text)
    return F.regexp_replace(plain, r"[^0-9.\-]", "")


def number_value_and_code(x: Column, k: Column, digits: Column) -> Column:
    """``struct<value double, code string>`` from a member, its JSON kind and its digit text.

    Absent or JSON null: null, no code. Boolean: NUM_BOOL. Array or object: NUM_TYPE.
    Number: kept (NaN too). Text: nothing left (or only '-') is NUM_EMPTY, a non-decimal rest
    NUM_INVALID. A negative result becomes null with NEGATIVE.
    """
    is_text = k == "string"
    empty = (digits == "") | (digits == "-")
    valid = digits.rlike(_DECIMAL)
    parsed = F.when(k == "number", number_value(x)).when(is_text & valid, digits.try_cast("double"))
    code = (
        F.when(k == "boolean", F.lit("NUM_BOOL"))
        .when(k.isin("array", "object"), F.lit("NUM_TYPE"))
        .when(is_text & empty, F.lit("NUM_EMPTY"))
        .when(is_text & ~valid, F.lit("NUM_INVALID"))
    )
    return F.struct(parsed.alias("value"), code.alias("code"))


def non_negative(result: Column) -> Column:
    """A negative coerced value becomes null with the code NEGATIVE."""
    negative = result.getField("value") < 0
    return F.struct(
        F.when(negative, F.lit(None).cast("double")).otherwise(result.getField("value")).alias("value"),
        F.when(negative, F.lit("NEGATIVE")).otherwise(result.getField("code")).alias("code"),
    )


def null_below_one(value: Column) -> Column:
    """``struct<value, code>``: a PUE or cap below 1.0 is physically impossible and nulled."""
    below = value < 1.0
    return F.struct(
        F.when(below, F.lit(None).cast("double")).otherwise(value).alias("value"),
        F.when(below, F.lit("PUE_BELOW_ONE")).alias("code"),
    )
