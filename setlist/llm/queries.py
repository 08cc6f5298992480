"""The text operators applied to the tables of a folder: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from setlist.llm.common_lines import drop_common_lines
from setlist.llm.decontamination import find_test_items
from setlist.llm.html_text import extract_main_text
from setlist.llm.jaccard import similar_groups
from setlist.llm.language import identify_language, train_language_model
from setlist.llm.quality import QUALITY_COLUMNS, judge_quality
from setlist.llm.secrets import scan_secrets
from setlist.llm.sentencepiece_codec import PieceCodec, encode_pieces
from setlist.llm.token_files import read_token_files, write_token_files
from setlist.llm.toxicity import score_toxicity, train_toxicity_index
from setlist.llm.url_examples import labelled_urls
from setlist.llm.urls import judge_urls, train_url_model
from setlist.sources.tables import new_run_dir, read_table


def fold(key: Column, folds: int) -> Column:
    """A stable fold number of a row's key, for held-out evaluation."""
    return F.crc32(key.cast("string")) % folds


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with their positions."""
    found = scan_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    names = ("n_assign", "n_access", "n_hex", "base_sha256", "spans")
    return found.select("doc_id", *[F.col(f"secrets.{name}") for name in names])


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and the keep-or-drop verdict of every document."""
    judged = judge_quality(documents(spark, tables_dir).select("doc_id", "text"))
    return judged.select("doc_id", *[F.col(f"quality.{name}") for name in QUALITY_COLUMNS])


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two folds of three."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train_language_model(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"), train_url_model(labelled_urls(spark)))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document with its nearest labelled examples, learned from three
    folds of four."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = fold(F.col("doc_id"), 4) == 2
    trained = train_toxicity_index(docs.join(labels.where(~held_out), "doc_id"))
    return score_toxicity(docs, trained).select(
        "doc_id", held_out.alias("held_out"), "toxicity.*"
    )


def test_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they hold."""
    return find_test_items(
        documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(documents(spark, tables_dir), words=4, percent=85)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder`` or, by default, the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    codec = PieceCodec(tokenizer_path("piece_bpe_32k.model"), shared=True)
    return encode_pieces(documents(spark, tables_dir).select("doc_id", "text"), codec).select(
        "doc_id", "pieces.*"
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in newly written token files."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(
        documents(spark, tables_dir), folder, tokenizer_path("byte_bpe_50k.json"), end_id=2
    )
    return read_token_files(spark, folder)


def common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the long lines that it shares with four others or more, except in
    the document that keeps them."""
    found = drop_common_lines(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select(
        "doc_id", "lines.n_lines", "lines.n_dropped",
        F.sha2("lines.text", 256).alias("kept_sha256"),
    )
