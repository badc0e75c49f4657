"""JSON handling for model replies, on Spark's VARIANT type.

Replies are parsed with the rules of a strict, standard JSON reader:

* exactly one value, nothing after it (the built-in parser would ignore trailing text);
* the literals NaN, Infinity and -Infinity are numbers (the built-in parser rejects them);
* a repeated key keeps its last value (session setting ``spark.sql.variant.allowDuplicateKeys``).

The first two are handled by wrapping the text in an array with a sentinel string as the
second element, and by turning non-finite literals outside strings into marker strings
before parsing. Every helper returns a Column, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions.text import utrim

# Second element of the wrapper array; a parse that does not end on it had trailing text.
_SENTINEL_TEXT = "\u0001end-of-reply"
_SENTINEL_JSON = '"\\u0001end-of-reply"'

# Marker that stands for a non-finite number literal after rewriting.
NONFINITE_MARKER = "@@json-nonfinite@@"

# A NaN / Infinity / -Infinity token that is not inside a string: it must be followed by an
# even number of unescaped double quotes.
_NONFINITE_TOKEN = (
    r"(?<![A-Za-z0-9_\"])(-?Infinity|NaN)(?![A-Za-z0-9_])"
    r"(?=(?:(?:[^\"\\]++|\\.)*+\"(?:[^\"\\]++|\\.)*+\")*+(?:[^\"\\]++|\\.)*+$)"
)


def _strict_parse(text: Column) -> Column:
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("," + _SENTINEL_JSON + "]")))
    ok = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL_TEXT)) & (
        F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(ok, F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_json_strict(text: Column) -> Column:
    """Parse one complete JSON value into a VARIANT; null when the text is not valid JSON."""
    plain = _strict_parse(text)
    rewritten = _strict_parse(F.regexp_replace(text, _NONFINITE_TOKEN, f'"{NONFINITE_MARKER}$1"'))
    needs_rewrite = text.rlike("NaN|Infinity")
    return F.when(utrim(text) == "", F.lit(None).cast("variant")).otherwise(
        F.coalesce(plain, F.when(needs_rewrite, rewritten))
    )


def field(v: Column, name: str) -> Column:
    """A top-level member as a VARIANT: SQL null when absent, a variant null for JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant") if name.isidentifier() else F.try_variant_get(
        v, '$["' + name.replace('"', '\\"') + '"]', "variant"
    )


def kind(x: Column) -> Column:
    """JSON kind of a VARIANT value: 'null', 'boolean', 'number', 'string', 'array', 'object'; null if absent."""
    s = F.schema_of_variant(x)
    as_text = F.try_variant_get(x, "$", "string")
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(s == "VOID", "null")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "STRING", F.when(as_text.startswith(NONFINITE_MARKER), "number").otherwise("string"))
        .when(s.startswith("ARRAY"), "array")
        .when(s.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def number_value(x: Column) -> Column:
    """The double value of a VARIANT that holds a JSON number (non-finite literals included)."""
    as_text = F.try_variant_get(x, "$", "string")
    marker = F.when(as_text.startswith(NONFINITE_MARKER), F.substring(as_text, len(NONFINITE_MARKER) + 1, 20))
    return (
        F.when(marker == "NaN", F.lit(float("nan")))
        .when(marker == "Infinity", F.lit(float("inf")))
        .when(marker == "-Infinity", F.lit(float("-inf")))
        .otherwise(F.try_variant_get(x, "$", "double"))
    )


def is_object(x: Column) -> Column:
    """True when a VARIANT holds a JSON object, false otherwise (null if absent).

    Reading the value as an empty struct succeeds only for objects and copies nothing, where
    ``schema_of_variant`` would spell out the schema of every member.
    """
    return F.when(x.isNotNull(), F.try_variant_get(x, "$", "struct<>").isNotNull())


def json_number_or_null(x: Column) -> Column:
    """The value when the member is a JSON number, else null (text, boolean, container, null)."""
    return F.when(kind(x) == "number", number_value(x))


def restore_nonfinite(json_text: Column) -> Column:
    """JSON text with NaN, Infinity and -Infinity written as they were before parsing."""
    literals = F.regexp_replace(json_text, f'"{NONFINITE_MARKER}(-?Infinity|NaN)"', "$1")
    return F.when(json_text.contains(NONFINITE_MARKER), literals).otherwise(json_text)


def as_text(x: Column) -> Column:
    """Any VARIANT value as text; strings unquoted, non-finite numbers as nan / inf / -inf."""
    s = F.try_variant_get(x, "$", "string")
    marker = F.when(s.startswith(NONFINITE_MARKER), F.substring(s, len(NONFINITE_MARKER) + 1, 20))
    return (
        F.when(F.schema_of_variant(x) == "VOID", F.lit(None).cast("string"))
        .when(marker == "NaN", "nan")
        .when(marker == "Infinity", "inf")
        .when(marker == "-Infinity", "-inf")
        .otherwise(restore_nonfinite(s))
    )


def object_keys(v: Column) -> Column:
    """Top-level keys of a VARIANT object (each once)."""
    return F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
