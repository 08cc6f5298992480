"""The stages of the corpus pipeline on small tables. All texts are made up."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from setlist.llm.columns import BATCH_BYTES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long"
PROSE = random.Random(5)


def prose(n: int = 60) -> str:
    return " ".join(f"word{PROSE.randrange(10**6)}" for _ in range(n))


@pytest.fixture
def tables(spark, tmp_path):
    """Two labelled examples of each kind, and a test item."""
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    items = spark.createDataFrame([(1, "which of these answers is the right one to give here")], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def documents(spark, texts):
    rows = [(i, text, "en", "web", len(text or ""), 1) for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is not None, i))


def test_one_of_each_group_stays(spark, tables):
    text = prose()
    near = text + " more"
    docs = documents(spark, [(3, text), (1, near), (2, prose()), (2, prose()), (4, None), (5, ""), (None, text), (None, text)])
    kept = pipeline.keep_one_of_similar(spark, docs, tables)
    assert ids(kept) == [None, None, 1, 2, 4, 5]
    assert kept.columns == docs.columns


def test_test_items_and_secrets(spark, tables):
    held = "they asked which of these answers is the right one to give here today"
    docs = documents(spark, [(1, held), (2, "password = abcdefghijkl0"), (3, None), (4, "")])
    clean = pipeline.drop_test_items(spark, docs, tables)
    assert ids(clean) == [2, 3, 4]
    masked = {r.doc_id: (r.text, r.n_chars) for r in pipeline.hide_secrets(spark, clean, tables).collect()}
    assert masked == {2: ("[SECRET]", 8), 3: (None, None), 4: ("", 0)}


def test_toxic_copies_go(spark, tables):
    docs = documents(spark, [(1, "a kind note for all of you"), (2, "you vile rotten liars"), (3, "you vile rotten liars"), (4, None)])
    assert ids(pipeline.drop_toxic(spark, docs, tables)) == [1, 4]


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES])
def test_empty_table(spark, tables, name):
    stage = dict(pipeline.STAGES)[name]
    assert stage(spark, documents(spark, [(1, "x")]).limit(0), tables).count() == 0


def test_long_texts_reach_python_in_small_batches(spark, tables):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(name)
    pipeline.drop_toxic(spark, documents(spark, [(1, "x")]), tables)

    @F.pandas_udf("long")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([texts.str.len().sum()] * len(texts))

    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("long "), 100_000).alias("text"))
    most = texts.select(together("text").alias("n")).agg(F.max("n")).first()[0]
    assert most <= BATCH_BYTES + 500_000
    spark.conf.set(name, 1 << 20)
    pipeline.drop_toxic(spark, documents(spark, [(1, "x")]), tables)
    assert spark.conf.get(name) == str(1 << 20)
    spark.conf.unset(name)
