"""Language identification in two steps: family first, then language.

A first set of linear classifiers picks the language family. Within a family, whose members
share much vocabulary and spelling, one linear support vector machine per pair of languages
votes. Both steps read hashed byte trigrams of the whole lower-cased text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Language codes by family. A language listed nowhere forms a family of its own.
FAMILIES: Mapping[str, Sequence[str]] = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNDETERMINED = "und"

#: Texts per language used for training, picked by hash among distinct texts.
SAMPLE_PER_LANGUAGE = 400

FEATURES = 1 << 13
#: A letter, or one of the few numbers, such as ½ and Ⅷ, that patterns take for letters.
MAYBE_LETTER = re.compile(r"[^\W\d_]")
#: ASCII characters other than letters count as spaces.
TO_SPACE = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def trigram_features(text: str) -> np.ndarray:
    """Square roots of trigram shares in a fixed number of hash buckets; a unit vector."""
    codes = text.lower().encode("utf-8", "replace").translate(TO_SPACE)
    b = np.frombuffer(b" " + codes + b"  ", np.uint8).astype(np.uint32)
    mixed = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77))
    mixed = (mixed ^ (b[2:] * np.uint32(0xC2B2AE3D))) >> np.uint32(19)
    counts = np.bincount(mixed, minlength=FEATURES)
    counts[mixed[-1]] -= 1  # the padding alone
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def linear_svm(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Weights, bias last, of a linear support vector machine with squared hinge loss.

    Each step solves a least-squares problem over the rows inside the margin; the steps end
    when those rows no longer change.
    """
    kernel = (x @ x.T).astype(np.float64) + 1
    inside = np.ones(len(y), bool)
    dual = np.zeros(len(y))
    for _ in range(25):
        at = np.flatnonzero(inside)
        dual[:] = 0
        dual[at] = np.linalg.solve(kernel[np.ix_(at, at)] + ridge * np.eye(len(at)), y[at])
        now = y * (kernel @ dual) < 1
        if not now.any() or (now == inside).all():
            break
        inside = now
    return np.append(x.T @ dual, dual.sum()).astype(np.float32)


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in MAYBE_LETTER.finditer(text))


@dataclass(frozen=True)
class LanguageModel:
    """Families with their languages, and the weights of both steps."""

    families: tuple[tuple[str, ...], ...]
    family_weights: np.ndarray  # one row per family
    pair_weights: Mapping[tuple[str, str], np.ndarray]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a confidence from 0 to 1; ``und`` for a text without letters."""
        if not text or not self.families or not has_letter(text):
            return UNDETERMINED, 0.0
        x = np.append(trigram_features(text), np.float32(1))
        margin = 4.0
        languages = self.families[0]
        if len(self.families) > 1:
            scores = self.family_weights @ x
            order = np.argsort(-scores, kind="stable")
            languages = self.families[order[0]]
            margin = float(scores[order[0]] - scores[order[1]]) / 2
        votes = {language: [0, 0.0] for language in languages}
        for first, second in combinations(languages, 2):
            score = float(self.pair_weights[first, second] @ x)
            for language, its in ((first, score), (second, -score)):
                votes[language][0] += its > 0
                votes[language][1] += its
        best = max(languages, key=lambda language: votes[language])
        if len(languages) > 1:
            margin = min(margin, votes[best][1] / (len(languages) - 1))
        return best, float(1 / (1 + np.exp(-3 * margin)))


def fit_language_model(
    texts: Sequence[str], languages: Sequence[str], families: Mapping[str, Sequence[str]] = FAMILIES
) -> LanguageModel:
    known = sorted(set(languages))
    family_of = {language: name for name, members in families.items() for language in members}
    groups: dict[str, list[str]] = {}
    for language in known:
        groups.setdefault(family_of.get(language, language), []).append(language)
    x = np.array([trigram_features(t) for t in texts]).reshape(-1, FEATURES)
    label = np.array(languages, dtype=object)
    split = [np.isin(label, members) for members in groups.values()]
    weights = [linear_svm(x, np.where(mine, 1.0, -1.0)) for mine in split] if len(split) > 1 else []
    pairs = {}
    for members in groups.values():
        for first, second in combinations(members, 2):
            rows = (label == first) | (label == second)
            pairs[first, second] = linear_svm(x[rows], np.where(label[rows] == first, 1.0, -1.0))
    return LanguageModel(tuple(map(tuple, groups.values())), np.array(weights), pairs)


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    per_language: int = SAMPLE_PER_LANGUAGE,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Trains on about ``per_language`` distinct texts of each language.

    Rows with a null language or text, or without letters, teach nothing. The sample is taken
    by text hash, so it does not depend on how the table is stored.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    distinct = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    counts = {r["lang"]: r["texts"] for r in distinct.collect()}
    if not counts:
        return LanguageModel((), np.array([]), {})
    step = 1 << 20
    share = F.create_map(
        *[F.lit(v) for k, n in counts.items() for v in (k, min(step, step * per_language // n + 1))]
    )
    sample = (
        rows.where(F.pmod(F.xxhash64("text"), F.lit(step)) < share[F.col("lang")])
        .distinct()
        .orderBy("lang", F.xxhash64("text"))
        .collect()
    )
    return fit_language_model([r["text"] for r in sample], [r["lang"] for r in sample], families)


def identify_language(
    df: DataFrame, model: LanguageModel, text: str = "text", result: str = "language"
) -> DataFrame:
    """Adds a struct column with the predicted ``lang`` and its ``score`` (0 to 1).

    Null texts and texts without a letter get ``und`` and 0. Only the text is read.
    """

    @F.pandas_udf("lang string, score double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang", "score"])

    return df.withColumn(result, identify(F.col(text)))
