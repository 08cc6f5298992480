"""Quality rules applied as a short-circuit cascade.

A text is kept when no rule rejects it, so the order of the rules never changes the verdict,
only the work. The counts that are reported for every text are taken first. The cascade then times
what each rule needs beyond them and counts its rejections on a small sample, and runs the rules
by falling rejections per second: most bad texts leave after a cheap rule, and the costly ones,
such as compressing the text, only see what is left.
"""

from __future__ import annotations

import string
import time
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
MARKS = (string.digits + string.punctuation).encode()

#: Sampled texts for planning: at most SAMPLE_ROWS, picked by hash.
SAMPLE_ROWS = 400
SAMPLE_ONE_IN = 16


class TextStats:
    """Counts of one text, each computed when first asked for.

    Words are runs of characters other than space, tab, line and page breaks.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\x0b\x0c\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(" \t\x0b\x0c\r")]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words covered by a three-word window that occurs at least twice."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:], strict=False))
        if len(set(windows)) == len(windows):
            return 0
        count = Counter(windows)
        covered, total = 0, 0
        for start, window in enumerate(windows):
            if count[window] > 1:
                total += start + 3 - max(start, covered)
                covered = start + 3
        return total

    def reported(self) -> tuple[int, int, int, int, int]:
        """The counts that every text gets, whatever its verdict."""
        return (
            len(self.words), self.word_chars, self.n_symbols, self.n_dup_lines, self.n_repeat_words
        )


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a text."""

    name: str
    rejects: Callable[[TextStats], bool]


def too_short(s: TextStats) -> bool:
    return len(s.words) < 50


def mostly_repeated(s: TextStats) -> bool:
    return 100 * s.n_repeat_words > 50 * len(s.words)


def symbol_heavy(s: TextStats) -> bool:
    return 2 * s.n_symbols > len(s.words)


def odd_word_length(s: TextStats) -> bool:
    return not 2 * len(s.words) <= s.word_chars <= 20 * len(s.words)


def mostly_repeated_lines(s: TextStats) -> bool:
    return 100 * s.n_dup_lines > 30 * len(s.lines)


def few_letters(s: TextStats) -> bool:
    """Over 30 % of the text, white space aside, is ASCII digits and punctuation."""
    filled = s.data.translate(None, SPACES)
    return 10 * len(filled.translate(None, MARKS)) < 7 * len(filled)


def highly_compressible(s: TextStats) -> bool:
    """The text shrinks to less than a fifth, as passages repeated at any distance do."""
    return 5 * len(zlib.compress(s.data, 1)) < len(s.data)


BASE_RULES = (Rule("too_short", too_short), Rule("mostly_repeated", mostly_repeated))
RULES = (
    *BASE_RULES,
    Rule("symbol_heavy", symbol_heavy),
    Rule("odd_word_length", odd_word_length),
    Rule("mostly_repeated_lines", mostly_repeated_lines),
    Rule("few_letters", few_letters),
    Rule("highly_compressible", highly_compressible),
)


def passes(s: TextStats, rules: Sequence[Rule]) -> bool:
    """Whether no rule rejects the text. Rules after the first that does are not run."""
    return not any(rule.rejects(s) for rule in rules)


def plan_cascade(df: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> list[Rule]:
    """Orders rules by rejections per second of work on a sample of the texts.

    The sample holds at most ``SAMPLE_ROWS`` texts. A rule pays for what it needs beyond the
    reported counts. An empty table keeps the given order.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, texts = [], [TextStats(t) for t in batch["text"]]
            for s in texts:
                s.reported()
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = sum(rule.rejects(s) for s in texts)
                rows.append((i, rejected, time.perf_counter() - began))
            yield pd.DataFrame(rows, columns=["rule", "rejected", "seconds"])

    sample = (
        df.select(F.col(text).alias("text"))
        .where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_ONE_IN)) == 0)
        .limit(SAMPLE_ROWS)
    )
    measured = sample.mapInPandas(measure, "rule int, rejected long, seconds double")
    totals = measured.groupBy("rule").agg(F.sum("rejected") / F.sum("seconds"))
    gain = {row[0]: row[1] for row in totals.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0.0), i))]


QUALITY_COLUMNS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
    "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean",
}


def judge_quality(
    df: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    result: str = "quality",
) -> DataFrame:
    """Adds a struct column with the counts of each whole text and whether the text is kept.

    ``base_failed`` marks texts under 50 words or with more than half of their words in
    repeated three-word windows; ``kept`` is true when neither that nor any of ``rules``
    rejects the text. A null text counts as empty and fails. Rows are judged one by one, so
    repeated rows get equal verdicts.
    """
    ordered = plan_cascade(df, rules, text)

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in QUALITY_COLUMNS.items()))
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for value in batch:
                s = TextStats(value)
                counts = s.reported()
                failed = not passes(s, BASE_RULES)
                rows.append((*counts, failed, not failed and passes(s, ordered)))
            yield pd.DataFrame(rows, columns=list(QUALITY_COLUMNS))

    return df.withColumn(result, judge(F.col(text)))
