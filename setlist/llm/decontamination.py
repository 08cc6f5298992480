"""Finding test items inside documents.

A short item inside a long document has a tiny Jaccard similarity to it, so whole sketches
cannot be compared. Instead, each item keeps the minima of its shingle hashes, and documents
are searched for those: one more than a document that contains most of the item can lack. Items are partitioned by size; a class of longer items has a lower ceiling on its
minima, and shingles of a document above all ceilings are never looked up. Candidates are then
verified by exact shingle containment. Only DataFrame expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlist.llm.columns import let
from setlist.llm.components import stored
from setlist.sources.tables import new_run_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80


def word_list(text: Column) -> Column:
    """The lower-case words of a text."""
    return F.filter(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")


def shingles(text: Column, sizes: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    """Distinct hashes of the runs of as many words as ``sizes`` name; none for shorter texts."""

    def runs_of(w: Column, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(w) - (size - 1))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(w, i, F.lit(size))))
        return F.when(F.size(w) >= size, hashes)

    def runs(w: Column) -> Column:
        found = [F.coalesce(runs_of(w, size), F.array().cast("array<bigint>")) for size in sizes]
        return F.array_distinct(F.concat(*found) if len(found) > 1 else found[0])

    return let(word_list(text), runs)


def item_shingles(text: Column) -> Column:
    """The shingles of a test item; one of fewer words is a single shingle."""

    def short(w: Column) -> Column:
        return F.when((F.size(w) > 0) & (F.size(w) < SHINGLE_WORDS), F.array(F.xxhash64(w)))

    return F.coalesce(let(word_list(text), short), shingles(text))


def size_class(n: Column) -> Column:
    """Items of up to 1, 2, 4, 8, ... shingles fall into classes 0, 1, 2, 3, ..."""
    return F.ceil(F.log2(n)).cast("int")


def find_test_items(
    documents: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Returns each (``doc_id``, ``item_id``) where the document holds at least 80 % of the
    item's shingles, with ``n_shingles`` of the item, ``n_shared`` and ``containment``.

    An item under five words must occur word for word. Empty and null texts match nothing.
    Repeated rows count once; of several rows with one id the best match counts. Null ids are
    kept.
    """
    folder = new_run_dir(documents.sparkSession, "test-items")
    tests = stored(
        items.select(
            F.col(item_id).alias("item_id"), item_shingles(F.col(text)).alias("item"),
            F.least(F.size(word_list(F.col(text))), F.lit(SHINGLE_WORDS)).alias("words"),
        )
        .where(F.size("item") > 0).distinct()
        .withColumn("size_class", size_class(F.size("item"))),
        folder, "items",
    )
    # Documents are cut into shingles of five words, and of fewer only if some item is as short.
    sizes = sorted({SHINGLE_WORDS, *[r[0] for r in tests.select("words").distinct().collect()]})
    # One more than a matching document may lack, so it holds at least one of them.
    lacks = F.size("item") - F.ceil(F.size("item") * MIN_PERCENT / 100)
    minima = tests.select(
        "item_id", "size_class",
        F.explode(F.slice(F.array_sort("item"), F.lit(1), (lacks + 1).cast("int"))).alias("shingle"),
    )
    ceilings = minima.groupBy("size_class").agg(F.max("shingle").alias("ceiling"))
    highest = ceilings.agg(F.max("ceiling")).first()[0]
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    looked_up = docs.select("doc_id", F.explode(shingles(F.col("text"), sizes)).alias("shingle")).where(
        F.col("shingle") <= F.lit(highest)
    )
    candidates = stored(
        looked_up.join(minima, "shingle").select("doc_id", "item_id").distinct(), folder, "candidates"
    )
    found = candidates.withColumnsRenamed({"doc_id": "found_id", "item_id": "found_item"})
    return (
        docs.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")))
        .select("doc_id", "found_item", shingles(F.col("text"), sizes).alias("doc"))
        .join(tests, F.col("found_item").eqNullSafe(F.col("item_id")))
        .select(
            "doc_id", "item_id", F.size("item").alias("n_shingles"),
            F.size(F.array_intersect("item", "doc")).alias("n_shared"),
        )
        .withColumn("containment", F.col("n_shared") / F.col("n_shingles"))
        .where(100 * F.col("n_shared") >= MIN_PERCENT * F.col("n_shingles"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("containment", "n_shared", "n_shingles")).alias("best"))
        .select("doc_id", "item_id", "best.n_shingles", "best.n_shared", "best.containment")
    )


def without_test_items(documents: DataFrame, items: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """The documents that hold no test item."""
    found = find_test_items(documents, items, doc_id).select(F.col("doc_id").alias("found_id"))
    matches = documents[doc_id].eqNullSafe(F.col("found_id"))
    return documents.join(found.distinct(), matches, "left_anti")
