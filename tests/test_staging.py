"""Staging: token parsing, ranked labels and the whole staged table against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from setlist.functions.labels import ranked_labels
from setlist.functions.text import is_json_string_body, parse_token_list
from setlist.plans import jobs
from setlist.plans.staging import stage_playlists

BS = "\\"

# Raw title texts (a backslash is a literal character) and their expected token arrays.
TOKEN_CASES = [
    ("[run, gym, run]", ["run", "gym"]),
    ("[Run, run]", ["Run", "run"]),
    (f"[caf{BS}u00e9, jazz]", ["café", "jazz"]),
    (f"[{BS}ud83c{BS}udfb5]", ["\U0001f3b5"]),
    (f"[a{BS}u002cb]", ["a", "b"]),
    (f"[{BS}ta{BS}n, {BS}u00a0b{BS}u3000]", ["a", "b"]),
    ("[ , ,a,]", ["a"]),
    ("[a[b]c]", ["abc"]),
    ("[deep house]", ["deep house"]),
    ("['a', 'b']", ["'a'", "'b'"]),
    (f"[{BS}\"a{BS}\"]", ['"a"']),
    ("[]", []),
    ("", []),
    (None, []),
    ('["a", "b"]', []),
    (f"[a{BS}x]", []),
    (f"[{BS}ud83c]", []),
    (f"[{BS}udfb5x]", []),
    (f"[a{BS}]", []),
    ("[a\tb]", []),
    (f"[{BS}{BS}, x{BS}/y]", [BS, "x/y"]),
]


@pytest.mark.parametrize("text,expected", TOKEN_CASES)
def test_parse_token_list(spark, text, expected):
    df = spark.createDataFrame([(text,)], "tokens string")
    assert df.select(parse_token_list("tokens")).first()[0] == expected


def test_token_validity_on_long_escaped_text(spark):
    # Many escapes in one value must not exhaust the regex matcher's stack.
    body = "[" + ", ".join(f"w{i}{BS}u00e9" for i in range(20000)) + "]"
    df = spark.createDataFrame([(body,)], "tokens string")
    row = df.select(is_json_string_body("tokens"), F.size(parse_token_list("tokens"))).first()
    assert row[0] is True and row[1] == 20000


LABEL_CASES = [
    (("Pop", "Rock", "Jazz"), [("Pop", 1), ("Rock", 2), ("Jazz", 3)]),
    (("-", "Rock", None), [("Rock", 2)]),
    (("Pop", "Pop", "-"), [("Pop", 1), ("Pop", 2)]),
    ((None, "-", "-"), []),
    (("", " - ", None), [("", 1), (" - ", 2)]),
]


@pytest.mark.parametrize("labels,expected", LABEL_CASES)
def test_ranked_labels(spark, labels, expected):
    df = spark.createDataFrame([labels], "genre_1 string, genre_2 string, genre_3 string")
    got = df.select(ranked_labels(["genre_1", "genre_2", "genre_3"], "genre")).first()[0]
    assert [(r.genre, r.genre_rank) for r in got] == expected


def test_staged_schema_and_no_shuffle(spark, sf001):
    staged = jobs.stage(spark, sf001)
    assert staged.schema.simpleString() == (
        "struct<playlist_uri:string,owner:string,streams:bigint,stream30s:bigint,dau:bigint,"
        "wau:bigint,mau:bigint,mau_previous_month:bigint,mau_both_months:bigint,users:bigint,"
        "skippers:bigint,owner_country:string,n_tracks:bigint,n_local_tracks:bigint,"
        "n_artists:bigint,n_albums:bigint,monthly_stream30s:bigint,"
        "monthly_owner_stream30s:bigint,playlist_tokens:array<string>,"
        "playlist_genre:array<struct<genre:string,genre_rank:bigint>>,"
        "playlist_mood:array<struct<mood:string,mood_rank:bigint>>>"
    )
    # Staging itself is one projection: no shuffle and no Python.
    source = staged.sparkSession.read.parquet(f"{sf001}/playlist_summary.parquet")
    plan = stage_playlists(source)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_staging_keeps_every_row_and_extra_columns(spark, sf001):
    source = spark.read.parquet(f"{sf001}/playlist_summary.parquet")
    staged = stage_playlists(source, ("premium_mau",))
    assert staged.count() == source.count()
    assert staged.columns[-1] == "premium_mau"


def test_ratio_plan_has_no_shuffle_or_python(spark, sf001):
    from setlist.layout import PREMIUM_COLUMNS
    from setlist.plans.derived import playlist_ratios

    source = spark.read.parquet(f"{sf001}/playlist_summary.parquet")
    plan = playlist_ratios(stage_playlists(source, PREMIUM_COLUMNS))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "Exchange" not in text and "Python" not in text


RATIO_CASES = [
    # mau, previous mau, premium, previous premium -> share, previous share, growth, premium growth
    ((100, 80, 25, 10), (0.25, 0.125, 0.25, 1.5)),
    ((0, 50, 0, 5), (None, 0.1, -1.0, -1.0)),
    ((10, 0, 5, 0), (0.5, None, None, None)),
    ((None, 4, 1, None), (None, None, None, None)),
    ((4, 4, 8, 8), (2.0, 2.0, 0.0, 0.0)),
    ((-1, 2, 3, -3), (-3.0, -1.5, -1.5, -2.0)),
]


@pytest.mark.parametrize("values,expected", RATIO_CASES)
def test_ratios(spark, values, expected):
    from setlist.plans.derived import playlist_ratios

    df = spark.createDataFrame(
        [values], "mau bigint, mau_previous_month bigint, premium_mau bigint, premium_mau_previous_month bigint"
    )
    row = playlist_ratios(df).first()
    assert (
        row.mau_premium_ratio, row.mau_previous_month_premium_ratio, row.mau_growth_ratio,
        row.premium_mau_growth_ratio,
    ) == expected


def test_ratios_refuse_missing_premium_columns(spark):
    from setlist.plans.derived import playlist_ratios

    df = spark.createDataFrame([(1, 1)], "mau bigint, mau_previous_month bigint")
    with pytest.raises(ValueError, match="premium_mau"):
        playlist_ratios(df)
