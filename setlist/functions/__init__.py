"""Column expressions built from Spark's own functions (no Python UDFs)."""

from setlist.functions.labels import distinct_entries, drop_placeholders, pack_ranked, ranked_labels
from setlist.functions.ratios import growth_ratio, safe_divide, share_ratio
from setlist.functions.text import (
    distinct_tokens,
    drop_blank_tokens,
    is_json_string_body,
    json_unescape,
    parse_token_list,
    split_tokens,
    strip_brackets,
    trim_tokens,
    trim_unicode,
)

__all__ = [
    "distinct_entries",
    "distinct_tokens",
    "drop_blank_tokens",
    "drop_placeholders",
    "growth_ratio",
    "is_json_string_body",
    "json_unescape",
    "pack_ranked",
    "parse_token_list",
    "ranked_labels",
    "safe_divide",
    "share_ratio",
    "split_tokens",
    "strip_brackets",
    "trim_tokens",
    "trim_unicode",
]
