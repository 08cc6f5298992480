"""Staging: the published 21-column shape of the playlist source.

One projection over the source: the 18 scalar columns unchanged, the title text parsed into
``playlist_tokens``, and the numbered genre and mood columns packed into ranked arrays. No
row is filtered, merged or deduplicated, and the plan has no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.functions.labels import ranked_labels, ranked_labels_sql
from setlist.functions.names import quote_name
from setlist.functions.text import is_json_string_body, parse_token_list, token_list_sql
from setlist.layout import GENRE_COLUMNS, LOAD_KEYS, MOOD_COLUMNS, STAGED_SCALARS, TOKENS, KEY


def stage_playlists(source: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Source rows in staged form, plus any ``extra_columns`` carried through unchanged."""
    return source.select(
        *STAGED_SCALARS,
        parse_token_list(TOKENS).alias("playlist_tokens"),
        ranked_labels(GENRE_COLUMNS, "genre").alias("playlist_genre"),
        ranked_labels(MOOD_COLUMNS, "mood").alias("playlist_mood"),
        *extra_columns,
    )


def staged_expressions() -> dict[str, str]:
    """The staged columns as Spark SQL expressions over the source, for a lasting view."""
    return {
        **{c: quote_name(c) for c in STAGED_SCALARS},
        "playlist_tokens": token_list_sql(TOKENS),
        "playlist_genre": ranked_labels_sql(GENRE_COLUMNS, "genre"),
        "playlist_mood": ranked_labels_sql(MOOD_COLUMNS, "mood"),
    }


def malformed_token_lists(source: DataFrame) -> DataFrame:
    """Source rows whose title text is not a valid JSON string body once wrapped in quotes,
    which staging turns into empty token arrays: playlist_uri, tokens and the load keys."""
    return source.where(F.col(TOKENS).isNotNull() & ~is_json_string_body(TOKENS)).select(
        KEY, TOKENS, *LOAD_KEYS
    )
