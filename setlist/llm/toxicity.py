"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words. Terms that mark toxic
examples get extra weight: together they make up a fixed share of the vector of a text that has
any. The neighbours vote by similarity and are returned as evidence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain
from string import punctuation

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.columns import in_slices
from setlist.llm.jaccard import may_differ
from setlist.llm.words import UNSPACED, shingle_hashes, word_hashes

#: Labelled texts in the index, picked by hash; near copies with the same label count once.
MAX_EXAMPLES = 4000
COPY_PERCENT = 80
MAX_TERMS = 2000
#: A term marks the label when its chi-squared statistic against it is at least this.
MIN_CHI2 = 25.0
#: Besides whole words, their beginnings count as terms, so that inflected forms match. A
#: beginning says little alone, so it must make up at least this share of a text's words.
STEM_LENGTHS = (5, 6, 7)
STEM_SHARE = 1 / 150

#: Share of the marking terms in the squared length of a vector.
MARKED_SHARE = 0.8
#: A term in more than this share of the examples has a row of weights instead of a list.
FREQUENT_SHARE = 1 / 32

NEIGHBOURS = 15
#: Weight of the base rate in the vote; a lone weak neighbour moves a score little.
PRIOR_WEIGHT = 0.5
TOXIC_FROM = 0.3

WORD_CACHE = 200_000

#: ASCII characters other than letters and digits count as spaces.
TO_SPACE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def word_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of the lower-case text, and how often each occurs. A text of
    marks alone has its runs of marks as words."""
    text = (text or "").lower()
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    data = text.encode("utf-8", "replace")
    found = word_hashes(data.translate(TO_SPACE))
    if not len(found):
        found = word_hashes(data)
    return np.unique(found.view(np.int64), return_counts=True)


def word_terms(word: str) -> tuple[str, ...]:
    """The lower-case word without marks around it, and its beginnings."""
    word = word.lower().strip(punctuation)
    if not word.isalnum():
        ends = [i for i, c in enumerate(word) if c.isalnum()]
        word = word[ends[0]:ends[-1] + 1] if ends else ""
    if len(word) < 4:
        return ()
    return (word, *(word[:n] + "-" for n in STEM_LENGTHS if len(word) >= n))


def without_near_copies(texts: Sequence[str], labels: Sequence[int]) -> list[int]:
    """Positions of the texts that stay when near copies of an earlier one with the same label go.

    Texts are near copies when their sets of three-word windows have a Jaccard similarity of at
    least ``COPY_PERCENT`` / 100. Such sets share one of their rarest windows, more than they can
    differ in, so only texts that meet there are compared.
    """
    sets = [shingle_hashes(t.encode("utf-8", "replace"), 3) for t in texts]
    if not sets:
        return []
    # Windows of one text alone are counted only; the shared ones are numbered, rarest first.
    ordered = np.sort(np.concatenate(sets))
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    held = np.diff(first, append=len(ordered))
    shared, held = ordered[first[held > 1]], held[held > 1]
    rank = np.empty(len(shared), np.int64)
    rank[np.argsort(held, kind="stable")] = np.arange(len(shared))
    kept: list[int] = []
    numbers: dict[int, np.ndarray] = {}
    holders: dict[tuple[int, int], list[int]] = {}
    for i, (found, label) in enumerate(zip(sets, labels, strict=True)):
        at = np.searchsorted(shared, found)
        known = at < len(shared)
        known[known] = shared[at[known]] == found[known]
        own = np.sort(rank[at[known]])
        alone = len(found) - len(own)
        rarest = own[:max(0, may_differ(len(found), COPY_PERCENT) + 1 - alone)].tolist()
        met = {j for window in rarest for j in holders.get((label, window), ())}
        for j in met:
            common = len(np.intersect1d(own, numbers[j], assume_unique=True))
            if 100 * common >= COPY_PERCENT * (len(found) + len(sets[j]) - common):
                break
        else:
            kept.append(i)
            numbers[i] = own
            for window in rarest:
                holders.setdefault((label, window), []).append(i)
    return kept


@dataclass(frozen=True)
class ExampleIndex:
    """Unit vectors of the examples, by term: rows of weights for frequent terms, lists of
    examples and weights for the others."""

    ids: np.ndarray
    toxic: np.ndarray
    terms: np.ndarray  # ascending
    idf: np.ndarray
    marked: np.ndarray
    row_of: np.ndarray  # row of a frequent term, or -1
    rows: np.ndarray
    starts: np.ndarray
    holders: np.ndarray
    weights: np.ndarray
    base_rate: float

    def vector(self, asked: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The unit TF-IDF vector of distinct terms and their counts: positions of terms and
        weights. Terms that no example has add to the length of the vector only."""
        if not len(asked) or not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.terms, asked), len(self.terms) - 1)
        known = self.terms[at] == asked
        idf = np.where(known, self.idf[at], math.log(1 + len(self.ids)))
        weight = (1 + np.log(counts)) * idf
        marked = known & self.marked[at]
        squares = weight * weight
        marks = float(squares[marked].sum())
        others = float(squares[~marked].sum())
        if marks and others:
            marks, others = marks / MARKED_SHARE, others / (1 - MARKED_SHARE)
        weight /= np.where(marked, math.sqrt(marks), math.sqrt(others))
        return at[known], weight[known]

    def query(self, counts: Mapping[Hashable, int]) -> dict[int, float]:
        """The same vector from a mapping, as a mapping."""
        at, weight = self.vector(np.array(list(counts)), np.array(list(counts.values())))
        return dict(zip(at.tolist(), weight.tolist(), strict=True))

    def nearest(self, query: Mapping[int, float], k: int = NEIGHBOURS) -> list[tuple[int, float]]:
        """Positions and similarities of the k most similar examples with any shared term, for
        a vector as ``query`` gives it."""
        return self.nearest_to(np.array(list(query), np.int64), np.array(list(query.values())), k)

    def nearest_to(
        self, at: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS
    ) -> list[tuple[int, float]]:
        """The same for a vector as ``vector`` gives it."""
        if not len(at):
            return []
        row = self.row_of[at]
        score = weight[row >= 0].astype(np.float32) @ self.rows[row[row >= 0]]
        at, weight = at[row < 0], weight[row < 0]
        start = self.starts[at]
        held = self.starts[at + 1] - start
        place = np.arange(held.sum()) + np.repeat(start - np.cumsum(held) + held, held)
        score = score + np.bincount(
            self.holders[place], np.repeat(weight, held) * self.weights[place], len(self.ids)
        )
        least = np.partition(score, -k)[-k] if len(score) > k else 0.0
        near = np.flatnonzero((score >= least) & (score > 0))
        near = near[np.argsort(-score[near], kind="stable")][:k]
        return list(zip(near.tolist(), score[near].tolist(), strict=True))

    def score(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int], list[float]]:
        """Share of toxic neighbours weighted by squared similarity, with the neighbours."""
        near = self.nearest_to(*self.vector(terms, counts))
        votes = sum(s * s * self.toxic[i] for i, s in near) + PRIOR_WEIGHT * self.base_rate
        total = sum(s * s for _, s in near) + PRIOR_WEIGHT
        return (
            float(min(1.0, votes / total)), [int(self.ids[i]) for i, _ in near],
            [min(1.0, s) for _, s in near],
        )


def build_index(
    ids: Sequence[int],
    toxic: Sequence[int],
    counts: Sequence[Mapping[Hashable, int]],
    marks: Collection[Hashable] = (),
) -> ExampleIndex:
    """Indexes examples by their term counts; those without any of ``marks`` set the base rate."""
    return index_arrays(
        ids, toxic, [(np.array(list(c)), np.array(list(c.values()))) for c in counts], marks
    )


def index_arrays(
    ids: Sequence[int],
    toxic: Sequence[int],
    counts: Sequence[tuple[np.ndarray, np.ndarray]],
    marks: Collection[Hashable] = (),
) -> ExampleIndex:
    """The same from arrays of distinct terms and their counts, which take a small part of the
    memory of mappings."""
    marks = np.array(list(marks))
    silent = [y for y, (t, _) in zip(toxic, counts, strict=True) if not np.isin(marks, t).any()]
    nothing, empty = np.zeros(0, np.int64), np.zeros(0)
    terms, held = np.unique(np.concatenate([t for t, _ in counts] or [nothing]), return_counts=True)
    index = ExampleIndex(
        np.array(ids, np.int64), np.array(toxic, float), terms, np.log(1 + len(ids) / held),
        np.isin(terms, marks), empty, empty, empty, empty, empty,
        (sum(silent) + 0.05) / (len(silent) + 1),
    )
    vectors = [index.vector(*c) for c in counts]
    holders = np.repeat(np.arange(len(ids)), [len(at) for at, _ in vectors])
    term = np.concatenate([nothing, *(at for at, _ in vectors)])
    weights = np.concatenate([empty, *(weight for _, weight in vectors)])
    frequent = held > FREQUENT_SHARE * len(ids)
    row_of = np.where(frequent, np.cumsum(frequent) - 1, -1)
    rows = np.zeros((int(frequent.sum()), len(ids)), np.float32)
    often = frequent[term]
    rows[row_of[term[often]], holders[often]] = weights[often]
    order = np.flatnonzero(~often)[np.argsort(term[~often], kind="stable")]
    starts = np.concatenate(([0], np.cumsum(np.where(frequent, 0, held))))
    return replace(
        index, row_of=row_of, rows=rows, starts=starts, holders=holders[order],
        weights=weights[order],
    )


class TermCounter:
    """Counts the terms of whole texts: the chosen ones, or all when none are given. Remembers
    the terms of the words it has seen."""

    def __init__(self, terms: Sequence[str] | None = None):
        self.terms = None if terms is None else frozenset(terms)
        self.starts = frozenset(t[:4] for t in terms or ())
        self.numbers = {t: i for i, t in enumerate(terms or ())}
        self.known: dict[str, tuple[str, ...]] = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "known": {}}

    def __call__(self, text: str | None) -> dict[str, int]:
        words = text.split() if text else []
        if len(self.known) > WORD_CACHE:
            self.known.clear()
        for word in set(words).difference(self.known):
            if self.terms is None:
                self.known[word] = word_terms(word)
            elif word[0].isalnum() and word.lower()[:4] not in self.starts:
                self.known[word] = ()
            else:
                self.known[word] = tuple(t for t in word_terms(word) if t in self.terms)
        counts = Counter(chain.from_iterable(filter(None, map(self.known.__getitem__, words))))
        enough = STEM_SHARE * len(words)
        return {t: n for t, n in counts.items() if n >= enough or t[-1] != "-"}

    def with_words(
        self, marks: Mapping[str, int], text: str | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """All words of a text by hash, and the chosen terms found in it by number, with counts."""
        words, counts = word_counts(text)
        if not marks:
            return words, counts
        numbers = np.array([self.numbers[t] for t in marks])
        return np.append(words, numbers), np.append(counts, list(marks.values()))


def marking_terms(texts: Sequence[str], toxic: Sequence[int]) -> list[str]:
    """Terms found mostly and clearly more often in toxic examples, strongest first."""
    seen, terms_of = (Counter(), Counter()), TermCounter()
    for text, label in zip(texts, toxic, strict=True):
        seen[label].update(terms_of(text).keys())
    n, n_toxic = len(texts), sum(toxic)
    chosen = []
    for term, a in seen[1].items():
        b = seen[0][term]
        if a >= 3 and a >= 2 * b and n_toxic < n:
            apart = a * (n - n_toxic) - b * n_toxic
            chi2 = n * apart**2 / (n_toxic * (n - n_toxic) * (a + b) * max(n - a - b, 1))
            if chi2 >= MIN_CHI2:
                chosen.append((-chi2, term))
    return [term for _, term in sorted(chosen)[:MAX_TERMS]]


def train_toxicity_index(
    labelled: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> tuple[TermCounter, ExampleIndex]:
    """Builds the index from at most about ``max_examples`` labelled texts.

    ``labelled`` holds one row per labelled document. Rows with a null id, text or label are
    left out. Near copies would count one opinion many times, so one of those with the same
    label stays.
    """
    rows = labelled.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
        (F.col(toxic) > 0).cast("int").alias("toxic"),
    )
    # One condition per column: each is applied before a join that made the rows, so that
    # counting them moves no texts.
    for name in rows.columns:
        rows = rows.where(F.col(name).isNotNull())
    n = rows.select("doc_id", "toxic").count()
    step = 1 << 20
    sample = rows.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(step)) < step * max_examples // max(n, 1) + 1
    )
    first = F.min("doc_id").alias("doc_id")
    found = sample.groupBy("text", "toxic").agg(first).orderBy("doc_id", "toxic", "text").collect()
    kept = without_near_copies([r["text"] for r in found], [r["toxic"] for r in found])
    examples = [found[i] for i in kept]
    toxic_of, texts = [r["toxic"] for r in examples], [r["text"] for r in examples]
    counter = TermCounter(marking_terms(texts, toxic_of))
    counts = [counter.with_words(counter(t), t) for t in texts]
    index = index_arrays(
        [r["doc_id"] for r in examples], toxic_of, counts, counter.numbers.values()
    )
    return counter, index


TOXICITY_SCHEMA = (
    "score double, predicted int, neighbours array<long>, similarities array<double>, "
    "terms array<string>"
)


def score_toxicity(
    df: DataFrame,
    trained: tuple[TermCounter, ExampleIndex],
    text: str = "text",
    result: str = "toxicity",
) -> DataFrame:
    """Adds a struct column with the ``score`` (0 to 1), ``predicted`` (1 from 0.3 on) and the
    evidence: the nearest labelled documents, their similarities and the marking terms found.

    A text that shares no word with any example, an empty and a null text get the base rate
    and no neighbours. Equal texts get equal scores.
    """
    counter, index = trained
    columns = ["score", "predicted", "neighbours", "similarities", "terms"]

    @F.pandas_udf(TOXICITY_SCHEMA)
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(texts):
            rows = []
            for value in batch:
                marks = counter(value)
                score, near, similar = index.score(*counter.with_words(marks, value))
                rows.append((score, int(score >= TOXIC_FROM), near, similar, sorted(marks)))
            yield pd.DataFrame(rows, columns=columns)

    return df.withColumn(result, judge(F.col(text)))
