"""Allowing or blocking pages by their URL.

Explicit rules decide first; every other URL gets the verdict of a logistic regression over
hashed character n-grams of its host and path, trained on a small table of labelled URLs.
Everything runs as DataFrame expressions and Spark ML stages, without Python workers.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlist.llm.columns import let

NGRAM_SIZES = (3, 4, 5)
HASH_BUCKETS = 1 << 14


@dataclass(frozen=True)
class UrlRule:
    """``allow`` or ``block`` for a host, all its subdomains, and paths with one beginning."""

    verdict: str
    host: str
    path: str

    @property
    def label(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    lower = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(lower, F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


#: Probability from which the classifier blocks: a host that resembles no example is allowed.
BLOCK_FROM = 0.7


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as struct<label, verdict>, or null. ``rules`` is a short
    configured list."""
    chosen = F.lit(None).cast("struct<label:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.label), r.label)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(
            path, F.lit(rule.path)
        )
        value = F.struct(F.lit(rule.label).alias("label"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, value).otherwise(chosen)
    return chosen


def ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by the part they come from."""

    def of(part: Column, mark: str, n: int) -> Column:
        def cut(text: Column) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.length(text) - (n - 1), F.lit(1)))
            return F.transform(
                starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n)))
            )

        return let(F.concat(F.lit("^"), part, F.lit("$")), cut)

    marked = ((host, "h"), (path, "p"))
    return F.array_distinct(F.concat(*[of(part, mark, n) for part, mark in marked for n in NGRAM_SIZES]))


def train_url_model(labelled: DataFrame, url: str = "url", label: str = "blocked") -> PipelineModel:
    """Fits the classifier to a small table of URLs with a 0/1 ``label`` (1: block). Rows with
    a null label are left out."""
    address = F.col(url)
    examples = labelled.where(F.col(label).isNotNull()).select(
        F.col(label).cast("double").alias("label"),
        ngrams(url_host(address), url_path(address)).alias("url_ngrams"),
    )
    counts = HashingTF(
        inputCol="url_ngrams", outputCol="url_features", numFeatures=HASH_BUCKETS, binary=True
    )
    model = LogisticRegression(
        featuresCol="url_features", labelCol="label", predictionCol="url_block",
        rawPredictionCol="url_raw", probabilityCol="url_probability", regParam=0.01, maxIter=50,
        threshold=BLOCK_FROM,
    )
    return Pipeline(stages=[counts, model]).fit(examples)


def judge_urls(
    df: DataFrame,
    model: PipelineModel,
    rules: Sequence[UrlRule] = DEFAULT_RULES,
    url: str = "url",
    keys: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Returns ``keys``, ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    ``rule`` is the longest matching rule (``example.org/es/``) or null; ``verdict`` is that
    rule's, else the model's, ``allow`` or ``block``. Null and malformed URLs have an empty
    host and path and are judged by the model.
    """
    parts = df.select(*keys, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    judged = model.transform(
        parts.withColumn("url_ngrams", ngrams(F.col("host"), F.col("path"))).withColumn(
            "url_rule", rule
        )
    )
    by_model = F.when(F.col("url_block") == 1, "block").otherwise("allow")
    return judged.select(
        *keys, "host", "path",
        F.col("url_rule.label").alias("rule"),
        F.coalesce(F.col("url_rule.verdict"), by_model).alias("verdict"),
    )
