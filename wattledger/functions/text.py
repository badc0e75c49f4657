"""String expressions: Unicode trimming, empty-as-null, URL form decoding, list ordering keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: ASCII white space, the information separators
# U+001C..U+001F, and the Unicode space characters (NEL, no-break and typographic spaces,
# line and paragraph separators, ideographic space).
UNICODE_SPACE = (
    r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as one string, for trimming by character set.
TRIM_CHARACTERS = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def utrim(col: Column) -> Column:
    """Trim leading and trailing Unicode white space (``trim`` only removes spaces).

    ``btrim`` with a character set only looks at the two ends of the text, where a regular
    expression anchored at the end would be tried at every position of a long reply.
    """
    return F.btrim(col, F.lit(TRIM_CHARACTERS))


def blank_to_null(col: Column) -> Column:
    """Unicode-trimmed text, with empty text as null."""
    t = utrim(col)
    return F.when(t != "", t)


def url_form_decode(col: Column) -> Column:
    """Decode a URL form value: '+' is a space, %XX are UTF-8 bytes, a stray '%' stays.

    ``url_decode`` rejects a '%' that does not start an escape, so those are escaped first.
    Invalid UTF-8 sequences decode to U+FFFD.
    """
    escaped = F.regexp_replace(col, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)


def null_as_empty(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def unknown_if_blank(col: Column) -> Column:
    """Group key of the dashboard: null or '' becomes 'Unknown', anything else is kept exactly."""
    return F.when(col.isNull() | (col == ""), F.lit("Unknown")).otherwise(col)
