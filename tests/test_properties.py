"""Property tests: Spark's token parsing against a plain-Python reading of the same rule,
and the check report against the standalone checks."""

from __future__ import annotations

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from setlist.functions.text import UNICODE_WHITE_SPACE, parse_token_list
from setlist.operators.quality import (
    check_expression,
    check_length_between,
    check_not_null,
    check_report,
    check_unique,
    check_values_between,
    rules_from_table,
)
from setlist.plans.staging import stage_playlists

VALID = re.compile(
    r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}'
    r"|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})*",
    re.S,
)


def python_tokens(text):
    """The staging rule in plain Python, for comparison."""
    if text is None or not VALID.fullmatch(text):
        return []
    decoded = json.loads('"' + text + '"')
    pieces = decoded.replace("[", "").replace("]", "").split(",")
    out = []
    for p in (p.strip(UNICODE_WHITE_SPACE) for p in pieces):
        if p and p not in out:
            out.append(p)
    return out


# Title-like texts built from words, separators, white space and escapes, valid or not.
pieces = st.sampled_from(
    ["rock", "Rock", "lo fi", ",", ", ", " ,", "[", "]", "\\u00e9", "\\u002c", "\\t", "\\n",
     "\\ud83c\\udfb5", "\\ud83c", "\\udfb5", "\\x", '\\"', '"', "\\\\", "\\/", " ",
     "　", "\t", "'", "", "caf\\u00E9", "\\u00a0", "x"]
)
texts = st.one_of(st.none(), st.lists(pieces, max_size=12).map("".join))


@settings(max_examples=10, deadline=None)
@given(st.lists(texts, min_size=50, max_size=50))
def test_token_parsing_matches_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "tokens string")
    got = [r[0] for r in df.select(parse_token_list("tokens")).collect()]
    assert got == [python_tokens(t) for t in batch]
    for tokens in got:
        assert len(set(tokens)) == len(tokens)
        assert all(t and t == t.strip(UNICODE_WHITE_SPACE) for t in tokens)


def test_report_counts_equal_standalone_checks(spark, odd):
    source = spark.read.parquet(f"{odd}/playlist_summary.parquet")
    staged = stage_playlists(source)
    rules = rules_from_table(spark.read.parquet(f"{odd}/quality_rules.parquet"))
    report = {r.check_id: r.failures for r in check_report(staged, rules).collect()}
    assert staged.count() == source.count()
    for r in rules:
        if r.rule == "not_null":
            n = check_not_null(staged, r.column_name).count()
        elif r.rule == "unique":
            n = check_unique(staged, r.column_name, r.scope).count()
        elif r.rule == "length_between":
            n = check_length_between(staged, r.column_name, r.min_value, r.max_value, r.scope).count()
        elif r.rule == "values_between":
            n = check_values_between(staged, r.column_name, r.min_value, r.max_value, r.scope).count()
        else:
            n = check_expression(staged, r.column_name, r.expression, r.scope).count()
        assert report[r.check_id] == n, r


def test_report_with_several_unique_and_scoped_rules(spark):
    from collections import Counter

    from setlist.operators.quality import Rule, check_report_by

    # A made-up table and rules covering scoped and unscoped uniqueness on two columns.
    rows = [
        ("g1", "a", "x", 1), ("g1", "a", "x", None), ("g1", "b", "y", 3), ("g1", None, "y", 4),
        ("g2", "a", "z", 5), ("g2", "c", "z", -1), ("g2", "c", None, 7), ("g2", "c", "w", 8),
    ]
    df = spark.createDataFrame(rows, "g string, a string, b string, n bigint")
    rules = [
        Rule(1, "a", "unique"),
        Rule(2, "b", "unique", scope="a != 'a'"),
        Rule(3, "n", "not_null", severity="warn"),
        Rule(4, "n", "values_between", min_value=0),
        Rule(5, "a", "length_between", min_value=1, max_value=1, scope="n > 2"),
    ]

    def brute(part):
        def dupes(col, keep):
            c = Counter(r[col] for r in part if r[col] is not None and keep(r))
            return sum(1 for v in c.values() if v > 1)
        return {
            1: dupes(1, lambda r: True),
            2: dupes(2, lambda r: r[1] is not None and r[1] != "a"),
            3: sum(1 for r in part if r[3] is None),
            4: sum(1 for r in part if r[3] is not None and r[3] < 0),
            5: sum(1 for r in part if r[1] is not None and r[3] is not None and r[3] > 2 and len(r[1]) != 1),
        }

    overall = {r.check_id: r.failures for r in check_report(df, rules).collect()}
    assert overall == brute(rows)
    grouped = {(r.g, r.check_id): r.failures for r in check_report_by(df, rules, ["g"]).collect()}
    for g in ("g1", "g2"):
        expected = brute([r for r in rows if r[0] == g])
        assert {k: grouped[(g, k)] for k in expected} == expected
