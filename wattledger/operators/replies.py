"""Cleaning of model replies into invoice records.

A reply is an envelope (JSON text) whose ``output.message.content[0].text`` should hold the
invoice as JSON, possibly inside a code fence or prose. The chain, in order:

1. unwrap the text from the envelope;
2. isolate the JSON candidate (fence, else outermost braces, else the whole text);
3. parse it (one complete value; must be an object);
4. clean the six text fields, coerce the six numeric fields, null impossible PUE values,
   normalise the invoice date and billing period;
5. check the four required fields, build the storage key;
6. convert to USD with the rates in force and collect the ordered warning codes.

Every step is a column expression over one row, so the chain is a single narrow stage
with no shuffle and no Python evaluation. Each step materialises its result as a column
that later steps reference, so an expensive expression (a JSON parse) runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger import PIPELINE_VERSION
from wattledger.functions.dates import (
    normalise_date_parsed,
    normalise_period_parsed,
    parse_invoice_date,
    parse_period,
)
from wattledger.functions.numbers import (
    NUMERIC_FIELDS,
    non_negative,
    null_below_one,
    number_digits,
    number_text,
    number_value_and_code,
)
from wattledger.functions.payload import (
    as_text,
    field,
    is_object,
    json_number_or_null,
    kind,
    number_value,
    object_keys,
    parse_json_strict,
    restore_nonfinite,
)
from wattledger.functions.text import utrim
from wattledger.operators import checks, conversion
from wattledger.session import spread_rows

# Members an energy reply is expected to carry, in the order missing ones are listed.
EXPECTED_KEYS = (
    "vendor", "invoice_number", "invoice_date", "period", "currency", "total_amount", "tax_amount",
    "total_volume_kwh", "base_rate", "current_pue", "pue_cap", "city", "country", "country_code",
)
TEXT_FIELDS = ("vendor", "invoice_number", "currency", "city", "country", "country_code")
REQUIRED_FIELDS = ("vendor", "invoice_number", "invoice_date", "total_amount")
REJECT_REASONS = ("unwrap", "invalid_json", "not_object", "missing_fields")
RECORD_KEY_PREFIX = "processed/invoices/"

_FENCE = r"(?s)```(?:json)?(.*?)```"
_BRACES = r"(?s)\{.*\}"


def record_key(invoice_number: Column) -> Column:
    """Storage key of an invoice: the number with '/' as '-' and ' ' as '_'."""
    return F.concat(F.lit(RECORD_KEY_PREFIX), F.translate(invoice_number, "/ ", "-_"), F.lit(".json"))


def unwrap(replies: DataFrame) -> DataFrame:
    """Add ``text`` (the reply text, unchanged) and ``unwrap_error`` ('invalid_envelope' or 'unexpected_shape')."""
    with_env = replies.withColumn("_env", parse_json_strict(F.col("envelope")))
    text_v = F.try_variant_get(F.col("_env"), "$.output.message.content[0].text", "variant")
    with_text = with_env.withColumn("_text_v", text_v)
    is_text = kind(F.col("_text_v")) == "string"
    return with_text.withColumn(
        "text", F.when(is_text, F.try_variant_get(F.col("_text_v"), "$", "string"))
    ).withColumn(
        "unwrap_error",
        F.when(F.col("_env").isNull(), F.lit("invalid_envelope")).when(~F.coalesce(is_text, F.lit(False)), F.lit("unexpected_shape")),
    ).drop("_env", "_text_v")


def isolate(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``method`` ('fence', 'braces', 'whole') and the trimmed JSON ``candidate``."""
    t = F.col(text)
    fence = t.rlike(_FENCE)
    braces = t.rlike(_BRACES)
    method = F.when(t.isNull(), F.lit(None).cast("string")).when(fence, "fence").when(braces, "braces").otherwise("whole")
    raw = (
        F.when(fence, F.regexp_extract(t, _FENCE, 1))
        .when(braces, F.regexp_extract(t, _BRACES, 0))
        .otherwise(t)
    )
    return df.withColumn("method", method).withColumn("candidate", utrim(raw))


def parse(df: DataFrame, candidate: str = "candidate") -> DataFrame:
    """Add ``payload`` (VARIANT object) and ``outcome`` ('ok', 'invalid_json', 'not_object')."""
    parsed = df.withColumn("_parsed", parse_json_strict(F.col(candidate)))
    outcome = (
        F.when(F.col(candidate).isNull(), F.lit(None).cast("string"))
        .when(F.col("_parsed").isNull(), "invalid_json")
        .when(~is_object(F.col("_parsed")), "not_object")
        .otherwise("ok")
    )
    return parsed.withColumn("outcome", outcome).withColumn(
        "payload", F.when(F.col("outcome") == "ok", F.col("_parsed"))
    ).drop("_parsed")


def key_report(df: DataFrame) -> DataFrame:
    """Add ``missing_keys`` (expected keys absent, in order) and ``unknown_keys`` (others, sorted)."""
    p = F.col("payload")
    missing = F.filter(F.array(*[F.when(field(p, k).isNull(), F.lit(k)) for k in EXPECTED_KEYS]), lambda x: x.isNotNull())
    unknown = F.array_sort(F.array_except(object_keys(p), F.array(*[F.lit(k) for k in EXPECTED_KEYS])))
    ok = F.col("outcome") == "ok"
    return df.withColumn("missing_keys", F.when(ok, missing)).withColumn("unknown_keys", F.when(ok, unknown))


def extract_members(df: DataFrame) -> DataFrame:
    """Pull every member the cleaning needs out of the payload once, as VARIANT columns ``m_<name>``."""
    p = F.col("payload")
    names = list(EXPECTED_KEYS) + ["usd_rate", "total_amount_usd"]
    return df.select("*", *[field(p, n).alias(f"m_{n}") for n in names])


def clean_text_fields(df: DataFrame) -> DataFrame:
    """Trimmed text fields, empty as null; currency upper-cased; country code upper-cased, 2 characters."""
    out = df.select("*", *[utrim(as_text(F.col(f"m_{n}"))).alias(f"_t_{n}") for n in TEXT_FIELDS])
    cleaned = {n: F.when(F.col(f"_t_{n}") != "", F.col(f"_t_{n}")) for n in TEXT_FIELDS}
    cleaned["currency"] = F.upper(cleaned["currency"])
    cleaned["country_code"] = F.substring(F.upper(cleaned["country_code"]), 1, 2)
    return out.select("*", *[c.alias(n) for n, c in cleaned.items()]).drop(*[f"_t_{n}" for n in TEXT_FIELDS])


def coerce_numbers(df: DataFrame) -> DataFrame:
    """Coerce the six numeric fields; ``number_codes`` lists their codes in field order.

    Each stage is its own projection over columns of the previous one, which keeps the
    generated code small: kind, trimmed text of text members, then digits, then value and code.
    """
    out = df.select("*", *[kind(F.col(f"m_{n}")).alias(f"_k_{n}") for n in NUMERIC_FIELDS])
    out = out.select("*", *[number_text(F.col(f"m_{n}"), F.col(f"_k_{n}")).alias(f"_s_{n}") for n in NUMERIC_FIELDS])
    out = out.select("*", *[number_digits(F.col(f"_s_{n}")).alias(f"_g_{n}") for n in NUMERIC_FIELDS])
    out = out.select(
        "*",
        *[
            number_value_and_code(F.col(f"m_{n}"), F.col(f"_k_{n}"), F.col(f"_g_{n}")).alias(f"_r_{n}")
            for n in NUMERIC_FIELDS
        ],
    )
    out = out.select("*", *[non_negative(F.col(f"_r_{n}")).alias(f"_n_{n}") for n in NUMERIC_FIELDS])
    out = out.select(
        "*",
        *[F.col(f"_n_{n}.value").alias(n) for n in NUMERIC_FIELDS],
        F.filter(F.array(*[F.col(f"_n_{n}.code") for n in NUMERIC_FIELDS]), lambda c: c.isNotNull()).alias(
            "number_codes"
        ),
    )
    scratch = [f"_{p}_{n}" for p in "ksgrn" for n in NUMERIC_FIELDS]
    return out.drop(*scratch)


def null_impossible_pue(df: DataFrame) -> DataFrame:
    """PUE and cap below 1.0 become null; ``pue_codes`` has PUE_BELOW_ONE for each."""
    pue = null_below_one(F.col("current_pue"))
    cap = null_below_one(F.col("pue_cap"))
    return df.withColumn("_pue", pue).withColumn("_cap", cap).withColumn("current_pue", F.col("_pue.value")).withColumn(
        "pue_cap", F.col("_cap.value")
    ).withColumn(
        "pue_codes", F.filter(F.array(F.col("_pue.code"), F.col("_cap.code")), lambda c: c.isNotNull())
    ).drop("_pue", "_cap")


def normalise_dates(df: DataFrame) -> DataFrame:
    """``invoice_date`` and ``period`` normalised, with ``date_warning`` and ``period_warning``.

    Trimmed text, parsed value and the final value each get their own projection, so the
    layout parsers run once per row and the generated code stays small.
    """
    staged = df.select(
        "*",
        utrim(as_text(F.col("m_invoice_date"))).alias("_date_text"),
        utrim(as_text(F.col("m_period"))).alias("_period_text"),
    )
    staged = staged.select(
        "*",
        parse_invoice_date(F.col("_date_text")).alias("_date_parsed"),
        parse_period(F.col("_period_text")).alias("_period_parsed"),
    )
    staged = staged.select(
        "*",
        normalise_date_parsed(F.col("_date_text"), F.col("_date_parsed")).alias("_d"),
        normalise_period_parsed(F.col("_period_text"), F.col("_period_parsed")).alias("_p"),
    )
    return staged.select(
        "*",
        F.col("_d.value").alias("invoice_date"),
        F.col("_d.code").alias("date_warning"),
        F.col("_p.value").alias("period"),
        F.col("_p.code").alias("period_warning"),
    ).drop("_d", "_p", "_date_text", "_period_text", "_date_parsed", "_period_parsed")


def required_check(df: DataFrame) -> DataFrame:
    """``missing_fields`` (required fields that are null, in order) and ``accepted``."""
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]), lambda x: x.isNotNull()
    )
    return df.withColumn("missing_fields", missing).withColumn("accepted", F.size("missing_fields") == 0)


def clean_payloads(df: DataFrame) -> DataFrame:
    """Steps 4 and 5 over parsed rows (``payload`` set where ``outcome`` is 'ok')."""
    out = extract_members(df)
    out = clean_text_fields(out)
    out = coerce_numbers(out)
    out = null_impossible_pue(out)
    out = normalise_dates(out)
    return required_check(out)


# Columns kept when parsed replies are saved.
PARSED_COLUMNS = (
    "reply_id", "batch_id", "source_file", "prompt_version", "model_used", "replied_at", "duration_ms",
    "unwrap_error", "method", "candidate", "outcome", "payload", "envelope",
)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Steps 1-3: unwrap, isolate and parse every reply."""
    return parse(isolate(unwrap(spread_rows(replies)))).select(*PARSED_COLUMNS)


def classify(parsed: DataFrame) -> DataFrame:
    """Steps 4-5 over parsed replies, with ``status``, ``reason`` and ``record_key``.

    Rejected replies keep their raw ``envelope``; it is null for accepted ones.

    Filter on the result only after saving it: a filter on ``status`` would otherwise be
    rewritten into one condition holding the whole cleaning chain.
    """
    out = clean_payloads(parsed)
    reason = (
        F.when(F.col("unwrap_error").isNotNull(), "unwrap")
        .when(F.col("outcome") != "ok", F.col("outcome"))
        .when(~F.col("accepted"), "missing_fields")
    )
    out = out.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    )
    accepted = F.col("status") == "accepted"
    return out.withColumn("record_key", F.when(accepted, record_key(F.col("invoice_number")))).withColumn(
        "envelope", F.when(~accepted, F.col("envelope"))
    )


def analyse(replies: DataFrame) -> DataFrame:
    """Every reply through steps 1-5."""
    return classify(parse_replies(replies))


def outcomes(analysed: DataFrame) -> DataFrame:
    """One row per reply: status, rejection reason and the storage key of accepted invoices."""
    return analysed.select("reply_id", "status", "reason", "record_key")


def documents_to_retry(analysed: DataFrame) -> DataFrame:
    """Documents without any accepted reply: how often they were tried, and their last raw reply."""
    last = F.max_by(F.struct("reply_id", "replied_at", "reason", "envelope"), F.struct("replied_at", "reply_id"))
    tried = analysed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == "accepted").alias("_accepted"), last.alias("_last")
    )
    return tried.where(F.col("_accepted") == 0).select(
        "source_file", "attempts",
        *[F.col(f"_last.{c}").alias(f"last_{c}") for c in ("reply_id", "replied_at", "reason", "envelope")],
    )


def summarise_batches(analysed: DataFrame) -> DataFrame:
    """Per batch: replies, accepted, rejections per reason, and whether the batch failed."""
    r = F.col("reason")
    return (
        analysed.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("replies"),
            F.count_if(F.col("status") == "accepted").alias("accepted"),
            *[F.count_if(r == reason).alias(f"rejected_{reason}") for reason in REJECT_REASONS],
        )
        .withColumn("failed", F.col("accepted") < F.col("replies"))
        .orderBy("batch_id")
    )


def warning_codes(converted: DataFrame) -> Column:
    """Ordered data-quality codes of a cleaned, converted reply row."""
    c = F.col
    codes = [
        c("number_codes"),
        c("pue_codes"),
        F.filter(F.array(c("date_warning"), c("period_warning")), lambda x: x.isNotNull()),
        checks.codes_array(
            checks.cross_check_codes(
                c("fx_status"), c("total_volume_kwh"), c("base_rate"), c("current_pue"), c("tax_amount"),
                c("total_amount"), c("period"), c("invoice_date"),
            )
        ),
    ]
    return F.concat(*codes)


def clean_records(analysed: DataFrame, fx_entries: DataFrame) -> DataFrame:
    """The cleaned, converted invoice record of every accepted reply, as appended to the invoice log."""
    accepted = analysed.where(F.col("status") == "accepted")
    converted = conversion.convert_with_rates_in_force(accepted, fx_entries, "replied_at")
    ok = F.col("fx_status") == "OK"
    expected = F.array(*[F.lit(k) for k in EXPECTED_KEYS + ("usd_rate", "total_amount_usd")])
    extras = F.map_filter(
        F.try_variant_get(F.col("payload"), "$", "map<string,variant>"), lambda k, v: ~F.array_contains(expected, k)
    )
    return converted.select(
        "reply_id",
        "record_key",
        "vendor", "invoice_number", "invoice_date", "period", "city", "country", "country_code", "currency",
        "total_amount", "tax_amount",
        F.when(ok, F.col("fx_rate")).otherwise(json_number_or_null(F.col("m_usd_rate"))).alias("usd_rate"),
        F.when(ok, F.col("fx_usd_total")).otherwise(json_number_or_null(F.col("m_total_amount_usd"))).alias(
            "total_amount_usd"
        ),
        "total_volume_kwh", "base_rate", "current_pue", "pue_cap",
        F.col("replied_at").alias("processed_at"),
        "source_file",
        F.lit(PIPELINE_VERSION).alias("pipeline_version"),
        F.col("duration_ms").cast("int").alias("processing_duration_ms"),
        F.coalesce(F.col("model_used"), F.lit("unknown")).alias("model_used"),
        warning_codes(converted).alias("warning_codes"),
        F.when(F.size(extras) > 0, restore_nonfinite(F.to_json(extras))).alias("extra_fields"),
    )


def compare_models(raw: DataFrame, analysed: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Per prompt version and model: replies, accepted and clean ones, tokens and median duration.

    ``raw`` and ``analysed`` have all replies and ``cleaned`` the records of the accepted ones. Rejected replies cost tokens too.
    An envelope that is no valid JSON, or whose token count is no number, adds 0.
    """
    tokens = lambda name: F.coalesce(F.sum(number_value(F.try_variant_get("_usage", f"$.usage.{name}", "variant")).cast("bigint")), F.lit(0))
    clean = cleaned.where(F.size("warning_codes") == 0).select("reply_id", F.lit(True).alias("_clean"))
    joined = raw.withColumn("_usage", parse_json_strict(F.col("envelope")))
    joined = joined.join(analysed.select("reply_id", "status"), "reply_id").join(clean, "reply_id", "left")
    accepted = F.count_if(F.col("status") == "accepted")
    return joined.groupBy(*[F.coalesce(c, F.lit("unknown")).alias(c) for c in ("prompt_version", "model_used")]).agg(
        F.count("*").alias("replies"), accepted.alias("accepted"), F.count("_clean").alias("accepted_clean"),
        (accepted / F.count("*")).alias("accepted_share"), tokens("inputTokens").alias("input_tokens"), tokens("outputTokens").alias("output_tokens"),
        F.median("duration_ms").alias("median_duration_ms"),
    )
