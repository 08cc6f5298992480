"""Dropping lines that many documents share, such as licence notes and page furniture.

Lines are compared by their key: without outer white space, in lower case. A long key found in
several documents loses all its lines but those of one document. Almost all lines are unique, so
two Bloom filters keep them out of the shuffle:

1. Every task marks the keys of its documents in a filter of keys seen once; a place marked again
   is also marked in a filter of keys seen twice. The filters of the tasks are merged the same
   way, segment by segment.
2. Only lines whose key may have been seen twice are shuffled, as checksums. They are counted,
   and the document that keeps each common line is chosen.
3. Every document drops the lines chosen in it.

The filters have a fixed number of bits per line up to ``MAX_FILTER_BITS``, which bounds what is
broadcast. Fuller filters let more unique lines through to the count; the result is the same.

Null and empty texts are one empty line. Rows are documents, so equal rows count as several; rows
that share an id keep and lose the same lines, and a null id is the smallest. An empty table gives
an empty result. Other columns pass unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlist.llm.columns import in_slices
from setlist.llm.components import stored
from setlist.sources.tables import new_run_dir

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BITS_PER_LINE = 16
#: Bounds of a filter: 128 KiB to 32 MiB.
MIN_FILTER_BITS, MAX_FILTER_BITS = 1 << 20, 1 << 28
#: Bits of a filter that are merged by one task at a time.
SEGMENT_BITS = 1 << 20
#: Parts of a very common line's documents when they are told to drop it.
SALTS = 16


def long_keys(text: str | None, min_chars: int) -> list[bytes]:
    """The key of every line; None for keys of fewer than ``min_chars`` characters."""
    keys = []
    for line in (text or "").encode("utf-8", "replace").lower().split(b"\n"):
        key = line.strip(WHITE_SPACE)
        long = len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)
        keys.append(key if long else None)
    return keys


def places(keys: list[bytes], bits: int) -> np.ndarray:
    """The two places of each key in a filter of ``bits`` bits (a power of two)."""
    import xxhash

    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
    mask = np.uint64(bits - 1)
    return np.stack([hashes & mask, (hashes >> np.uint64(32)) & mask]).astype(np.int64)


def filter_bits(documents: DataFrame, text: str) -> int:
    """Size of the filters for all lines of a table."""
    breaks = F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit("")))
    lines = documents.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    wanted = 1 << int(lines * BITS_PER_LINE).bit_length()
    return min(max(wanted, MIN_FILTER_BITS), MAX_FILTER_BITS)


def seen_twice(documents: DataFrame, text: str, min_chars: int, bits: int) -> np.ndarray:
    """The filter of keys seen in two documents or more, as bytes of eight bits each."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The places marked once and twice by one task, by segment."""
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            for value in batch[0]:
                keys = list({k for k in long_keys(value.as_py(), min_chars) if k})
                if keys:
                    found = np.unique(places(keys, bits))
                    twice[found[once[found]]] = True
                    once[found] = True
        for start in range(0, bits, SEGMENT_BITS):
            marks = [np.flatnonzero(f[start:start + SEGMENT_BITS]).astype("<u4") for f in (once, twice)]
            if len(marks[0]):
                yield pa.record_batch(
                    [[start // SEGMENT_BITS], *[pa.array([m.tobytes()], pa.binary()) for m in marks]],
                    names=["segment", "once", "twice"],
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The filter of keys seen twice for every segment; its parts follow each other."""
        current, once, twice = None, None, None

        def packed() -> pa.RecordBatch:
            return pa.record_batch(
                [[current], pa.array([np.packbits(twice).tobytes()], pa.binary())],
                names=["segment", "twice"],
            )

        for batch in batches:
            for segment, marked, again in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if segment != current:
                    if current is not None:
                        yield packed()
                    current = segment
                    once, twice = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
                found = np.frombuffer(marked, "<u4")
                twice[found[once[found]]] = True
                twice[np.frombuffer(again, "<u4")] = True
                once[found] = True
        if current is not None:
            yield packed()

    parts = documents.select(text).mapInArrow(mark, "segment long, once binary, twice binary")
    merged = parts.repartition("segment").sortWithinPartitions("segment").mapInArrow(
        merge, "segment long, twice binary"
    )
    whole = np.zeros(bits // 8, np.uint8)
    for segment, twice in merged.collect():
        start = segment * SEGMENT_BITS // 8
        whole[start:start + SEGMENT_BITS // 8] = np.frombuffer(twice, np.uint8)
    return whole


def suspected_lines(documents: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """The lines whose key may be in two documents: ``id``, ``line`` (the key's checksum)."""
    bits = filter_bits(documents, text)
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(seen_twice(documents, text, min_chars, bits))

    @F.pandas_udf("array<binary>")
    def suspects(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        twice = shared.value
        for batch in in_slices(texts):
            found = []
            for value in batch:
                keys = list({k for k in long_keys(value, min_chars) if k})
                if keys:
                    at = places(keys, bits)
                    marked = (twice[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=0)
                    keys = [keys[i] for i in np.flatnonzero(marked)]
                found.append([hashlib.sha256(k).digest() for k in keys])
            yield pd.Series(found, dtype=object)

    return documents.select(F.col(key).alias("id"), F.explode(suspects(text)).alias("line"))


def without_lines(text: Column, dropped: Column | str, min_chars: int) -> Column:
    """The text without the lines whose key's checksum is listed, and their number. Without a
    list the text is null."""

    @F.pandas_udf("text string, n_dropped long")
    def kept_lines(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, checksums in zip(texts, lists, strict=True):
            if checksums is None:
                rows.append((None, 0))
                continue
            listed, lines = set(checksums), whole.split("\n")
            kept = [
                line for line, key in zip(lines, long_keys(whole, min_chars), strict=True)
                if key is None or hashlib.sha256(key).digest() not in listed
            ]
            rows.append(("\n".join(kept), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_dropped"])

    return kept_lines(text, dropped)


def drop_common_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 40,
    min_documents: int = 5, result: str = "lines", folder: str | None = None,
) -> DataFrame:
    """Adds a struct column with the ``text`` without common lines, its ``n_lines`` before and
    the number ``n_dropped``.

    A line is common when its key has ``min_chars`` characters or more and is found in
    ``min_documents`` documents or more; the largest ``key`` among them keeps it."""
    folder = folder or new_run_dir(documents.sparkSession, "common-lines")
    suspected = stored(suspected_lines(documents, key, text, min_chars), folder, "suspected")
    common = suspected.groupBy("line").agg(
        F.count("*").alias("documents"), F.max("id").alias("keeper")
    ).where(F.col("documents") >= min_documents)
    salts = F.explode(F.array(*[F.lit(i) for i in range(SALTS)]))
    salted = suspected.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    dropped = salted.join(common.select("line", "keeper", salts.alias("salt")), ["line", "salt"])
    by_document = dropped.where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy("id").agg(
        F.collect_set("line").alias("dropped")
    )
    listed = by_document.select(F.col("id").alias("_id"), F.col("dropped").alias("_dropped"))
    marked = documents.join(listed, F.col(key).eqNullSafe(F.col("_id")), "left")
    whole = F.coalesce(F.col(text), F.lit(""))
    changed = without_lines(F.when(F.col("_dropped").isNotNull(), whole), "_dropped", min_chars)
    return marked.withColumn("_kept", changed).withColumn(
        result,
        F.struct(
            F.coalesce("_kept.text", whole).alias("text"),
            F.size(F.split(whole, "\n", -1)).cast("long").alias("n_lines"),
            F.col("_kept.n_dropped").alias("n_dropped"),
        ),
    ).select(*documents.columns, result)
