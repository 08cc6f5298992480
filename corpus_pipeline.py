"""A document table prepared for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as Parquet
before the next stage reads it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm.columns import bound_batches
from setlist.llm.components import split_repeated, stored
from setlist.llm.decontamination import without_test_items
from setlist.llm.jaccard import similar_groups
from setlist.llm.secrets import mask_secrets
from setlist.llm.sentencepiece_codec import PieceCodec, encode_pieces
from setlist.llm.toxicity import TOXIC_FROM, score_toxicity, train_toxicity_index
from setlist.sources.tables import new_run_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored as toxic go; the labelled documents are the examples. Those that resemble
    no example, null and empty texts among them, stay."""
    bound_batches(spark)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    trained = train_toxicity_index(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = score_toxicity(docs, trained, result="toxicity_of_text")
    resembles = F.size("toxicity_of_text.neighbours") > 0
    toxic = resembles & (F.col("toxicity_of_text.score") >= TOXIC_FROM)
    return scored.where(~toxic).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays, and one row of it
    where rows repeat an id. Rows without an id are not compared and stay."""
    bound_batches(spark)
    folder = new_run_dir(spark, "one-of-similar")
    groups = similar_groups(docs)
    others = stored(groups.where("component_id != doc_id").select("doc_id"), folder, "others")
    single, repeated = split_repeated(docs.join(others, "doc_id", "left_anti"), "doc_id", folder)
    return single.unionByName(repeated.dropDuplicates(["doc_id"])).select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return without_test_items(docs, read_table(spark, tables_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Credentials in the texts are masked; every document stays."""
    bound_batches(spark)
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts become token ids of the SentencePiece model in TOKENIZER_DIR."""
    bound_batches(spark)
    codec = PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_pieces(docs, codec, result="pieces_of_text")
    return encoded.select("doc_id", "lang", "source", "pieces_of_text.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_test_items),
    ("secrets", hide_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder and returns the last result."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
