"""Parsing of the stringified title-token lists, e.g. ``[run, gym, caf\\u00e9]``.

The text arrives bracketed and comma-separated with JSON-style escapes. Parsing decodes the
escapes first (so an escaped comma splits), then removes brackets, splits, trims, drops
blanks and keeps the first occurrence of each token. Everything is a built-in expression or a
higher-order function, so it runs in the JVM on each row without a shuffle or Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from setlist.functions.names import sql_string

# The body of a valid JSON string literal: runs of characters other than a quote, a
# backslash or a control character; the short escapes; \u escapes outside the surrogate
# range; and \u escapes of a high surrogate followed by a low surrogate. Possessive
# quantifiers keep Java's matcher from backtracking on long texts.
JSON_STRING_BODY = (
    r'\A(?:[^"\\\x00-\x1f]++'
    r'|\\["\\/bfnrt]'
    r'|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}'
    r'|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}'
    r')*+\z'
)

# Characters with the Unicode White_Space property.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_string_body(col: Column | str) -> Column:
    """True when the text, wrapped in double quotes, is a valid JSON string; NULL stays NULL."""
    return _col(col).rlike(JSON_STRING_BODY)


def json_unescape(col: Column | str) -> Column:
    """Decodes JSON escapes (``\\uXXXX``, ``\\n``, ...) by reading the quoted text as JSON.

    Text that is not a valid JSON string body (a raw quote or control character, an unknown
    escape, a lone surrogate) gives NULL rather than a partial decode.
    """
    c = _col(col)
    return F.when(
        is_json_string_body(c), F.get_json_object(F.concat(F.lit('"'), c, F.lit('"')), "$")
    )


def strip_brackets(col: Column | str) -> Column:
    """Removes every ``[`` and ``]``, including those inside a token."""
    return F.regexp_replace(_col(col), r"[\[\]]", "")


def split_tokens(col: Column | str, sep: str = ",") -> Column:
    """Splits on a literal separator, keeping empty pieces."""
    return F.split(_col(col), "\\Q" + sep + "\\E", -1)


def trim_unicode(col: Column | str) -> Column:
    """Trims Unicode white space (tabs, newlines, no-break spaces, ...) from both ends."""
    return F.btrim(_col(col), F.lit(UNICODE_WHITE_SPACE))


def trim_tokens(arr: Column | str) -> Column:
    return F.transform(_col(arr), trim_unicode)


def drop_blank_tokens(arr: Column | str) -> Column:
    return F.filter(_col(arr), lambda t: t != "")


def distinct_tokens(arr: Column | str) -> Column:
    """Keeps the first occurrence of each token (case-sensitive)."""
    return F.array_distinct(_col(arr))


def parse_token_list(col: Column | str) -> Column:
    """The staged ``playlist_tokens`` array: decoded, de-bracketed, split, trimmed, non-blank
    and distinct in first-occurrence order (case-sensitive). Never NULL: NULL or undecodable
    text gives an empty array."""
    pieces = split_tokens(strip_brackets(json_unescape(col)))
    tokens = distinct_tokens(drop_blank_tokens(trim_tokens(pieces)))
    return F.coalesce(tokens, F.array().cast("array<string>"))


def token_list_sql(column: str) -> str:
    """``parse_token_list`` as Spark SQL text, for views that outlast the session."""
    body, blank = sql_string(JSON_STRING_BODY), sql_string(UNICODE_WHITE_SPACE)
    decoded = f"""CASE WHEN {column} RLIKE {body} THEN get_json_object(concat('"', {column}, '"'), '$') END"""
    pieces = f"split(translate({decoded}, '[]', ''), ',', -1)"
    tokens = f"array_distinct(filter(transform({pieces}, t -> btrim(t, {blank})), t -> t <> ''))"
    return f"coalesce({tokens}, CAST(array() AS ARRAY<STRING>))"
