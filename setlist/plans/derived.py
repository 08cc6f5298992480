"""Derived playlist measures: premium share and month-over-month growth, for each playlist and
for the audience of each genre and mood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.functions.ratios import growth_ratio, share_ratio
from setlist.layout import GENRE_COLUMNS, KEY, LOAD_ID, MOOD_COLUMNS, PLACEHOLDER_LABELS, PREMIUM_COLUMNS

OUTER_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def playlist_ratios(staged: DataFrame) -> DataFrame:
    """Appends mau_premium_ratio, mau_previous_month_premium_ratio, mau_growth_ratio and
    premium_mau_growth_ratio. The input must carry the two premium columns; they are never
    invented."""
    missing = [c for c in PREMIUM_COLUMNS + ("mau", "mau_previous_month") if c not in staged.columns]
    if missing:
        raise ValueError(f"playlist ratios need columns that are absent: {', '.join(missing)}")
    return staged.withColumns(
        {
            "mau_premium_ratio": share_ratio("premium_mau", "mau"),
            "mau_previous_month_premium_ratio": share_ratio(
                "premium_mau_previous_month", "mau_previous_month"
            ),
            "mau_growth_ratio": growth_ratio("mau", "mau_previous_month"),
            "premium_mau_growth_ratio": growth_ratio("premium_mau", "premium_mau_previous_month"),
        }
    )


def mau_growth(staged: DataFrame) -> DataFrame:
    """Appends mau_growth_ratio, the one ratio the staged columns alone can give."""
    return staged.withColumn("mau_growth_ratio", growth_ratio("mau", "mau_previous_month"))


def label_audience(source: DataFrame) -> DataFrame:
    """The audience of every genre and mood in every snapshot file: its playlists, monthly
    listeners, their growth and the premium share.

    Labels that differ only in case or outer white space are one label, and a row counts once
    under each of its labels. A ratio takes the rows that have both of its operands."""

    def labels(kind: str, columns: tuple[str, ...]):
        cleaned = [F.lower(F.regexp_replace(c, OUTER_SPACE, "")) for c in columns]
        named = F.filter(F.array(*cleaned), lambda x: ~x.isin("", *PLACEHOLDER_LABELS))
        return F.transform(
            F.array_distinct(named), lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("label"))
        )

    def total(column: str, other: str):
        return F.sum(F.when(F.col(other).isNotNull(), F.col(column)))

    every = F.concat(labels("genre", GENRE_COLUMNS), labels("mood", MOOD_COLUMNS))
    rows = source.select(
        LOAD_ID, KEY, "mau", "mau_previous_month", "premium_mau", F.inline(every)
    )
    return rows.groupBy(LOAD_ID, "kind", "label").agg(
        F.count_distinct(KEY).alias("playlists"),
        F.sum("mau").alias("mau"),
        growth_ratio(
            total("mau", "mau_previous_month"), total("mau_previous_month", "mau")
        ).alias("mau_growth_ratio"),
        share_ratio(total("premium_mau", "mau"), total("mau", "premium_mau")).alias(
            "mau_premium_ratio"
        ),
    )
