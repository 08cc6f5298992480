"""Column layout of the playlist tables and the fixed values the jobs depend on."""

from __future__ import annotations

# Load metadata added to every source row by the loader.
LOADED_AT = "meta_change_timestamp"
LOAD_ID = "meta_integration_identifier"
LOAD_KEYS = (LOAD_ID, LOADED_AT)

KEY = "playlist_uri"
OWNER = "owner"
TOKENS = "tokens"

# The 18 scalar columns that pass unchanged from the source into staging, in published order.
STAGED_SCALARS = (
    "playlist_uri",
    "owner",
    "streams",
    "stream30s",
    "dau",
    "wau",
    "mau",
    "mau_previous_month",
    "mau_both_months",
    "users",
    "skippers",
    "owner_country",
    "n_tracks",
    "n_local_tracks",
    "n_artists",
    "n_albums",
    "monthly_stream30s",
    "monthly_owner_stream30s",
)

# Numbered label columns, best first, that staging packs into ranked arrays.
GENRE_COLUMNS = ("genre_1", "genre_2", "genre_3")
MOOD_COLUMNS = ("mood_1", "mood_2", "mood_3")

STAGED_ARRAYS = ("playlist_tokens", "playlist_genre", "playlist_mood")
STAGED_COLUMNS = STAGED_SCALARS + STAGED_ARRAYS

# Paid-plan listener counts; present in newer files only, carried past staging for the ratios.
PREMIUM_COLUMNS = ("premium_mau", "premium_mau_previous_month")

RATIO_COLUMNS = (
    "mau_premium_ratio",
    "mau_previous_month_premium_ratio",
    "mau_growth_ratio",
    "premium_mau_growth_ratio",
)

# The source table as the loader writes it: 25 file columns, the load metadata, then the
# two premium columns of the newer file layout.
SOURCE_DDL = (
    "playlist_uri string, owner string, streams bigint, stream30s bigint, dau bigint, "
    "wau bigint, mau bigint, mau_previous_month bigint, mau_both_months bigint, users bigint, "
    "skippers bigint, owner_country string, n_tracks bigint, n_local_tracks bigint, "
    "n_artists bigint, n_albums bigint, monthly_stream30s bigint, "
    "monthly_owner_stream30s bigint, tokens string, genre_1 string, genre_2 string, "
    "genre_3 string, mood_1 string, mood_2 string, mood_3 string, "
    "meta_change_timestamp timestamp, meta_integration_identifier string, "
    "premium_mau bigint, premium_mau_previous_month bigint"
)

# Spellings of a missing value in delimited files: the default set of the pandas CSV reader.
MISSING_VALUE_SPELLINGS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A genre or mood label meaning "no label".
PLACEHOLDER_LABELS = ("-",)

# The platform's own account, exempt from the key-shape checks.
PLATFORM_ACCOUNT = "curator"
