"""A Merkle manifest of a document table: checksums that prove each row's place in the table.

Every row is a leaf. The leaves of a language, in order of their ids, form a binary tree whose
root covers the language; the language roots, in order, form the tree of the whole table. A
node is the SHA-256 of its children's hexadecimal digests, and a last node without a neighbour
is hashed alone. A row's witness is the list of neighbours on its way to the root: with it, the
row can be checked against the root without reading the table.

Trees are built by appending. Open subtrees wait on a stack; when a neighbour of the same
height is complete, the two are joined, and the witnesses of all leaves below them grow by the
other one's digest. A table is cut into blocks of aligned leaves that tasks build
independently. The block roots are then appended in turn, as leaves of the next tree, until one
root is left, and a leaf's witness goes on with its block's.

Nulls in any column are part of the checksum and differ from empty texts; a null language comes
first. Equal rows are leaves of their own next to each other; rows that share an id are ordered
by checksum. An empty table has an empty manifest. Only the named columns count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from setlist.llm.components import stored
from setlist.sources.tables import new_run_dir

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Height of the subtree that one task builds at a time.
BLOCK_HEIGHT = 12
DIGEST_BYTES = 32


def leaf_digest(columns: Sequence[Column | str] = DOCUMENT_COLUMNS) -> Column:
    """Checksum of a row: every value with its length in bytes, a null as ``-``."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        length = F.octet_length(value).cast("string")
        parts.append(F.coalesce(F.concat(length, F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def joined(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


class OpenTree:
    """A tree that grows leaf by leaf, with the witnesses of its leaves so far."""

    def __init__(self) -> None:
        self.open: list[tuple[int, str, int]] = []  # height, digest and first leaf
        self.witnesses: list[bytearray] = []

    def append(self, digest: str) -> None:
        self.open.append((0, digest, len(self.witnesses)))
        self.witnesses.append(bytearray())
        self._join()

    def _join(self) -> None:
        """Joins neighbours of the same height and extends the witnesses below them."""
        while len(self.open) > 1 and self.open[-1][0] == self.open[-2][0]:
            _, right, middle = self.open.pop()
            height, left, first = self.open.pop()
            for other, start, end in ((right, first, middle), (left, middle, None)):
                digest = bytes.fromhex(other)
                for witness in self.witnesses[start:end]:
                    witness += digest
            self.open.append((height + 1, joined(left, right), first))

    def close(self, height: int = 0) -> str:
        """The root, once no leaf follows; a block of a larger tree reaches ``height``."""
        while len(self.open) > 1 or self.open[0][0] < height:
            level, digest, first = self.open.pop()
            self.open.append((level + 1, joined(digest), first))
            self._join()
        return self.open[0][1]


def neighbours(place: int, size: int, witness: bytes) -> Iterator[tuple[str | None, bool]]:
    """A leaf's neighbour on every level (None where it has none), and whether it is the left one."""
    at = 0
    while size > 1:
        if place ^ 1 < size:
            yield witness[at:at + DIGEST_BYTES].hex(), bool(place & 1)
            at += DIGEST_BYTES
        else:
            yield None, False
        place, size = place >> 1, size + 1 >> 1


def fold(digest: str, place: int, size: int, witness: bytes) -> str:
    """The root that a leaf leads to."""
    for other, left in neighbours(place, size, witness):
        pair = (digest,) if other is None else (other, digest) if left else (digest, other)
        digest = joined(*pair)
    return digest


def numbered(nodes: DataFrame, order: Sequence[str], folder: str, name: str) -> DataFrame:
    """Adds each node's ``place`` within its ``tree``, from 0, and the tree's ``size``.

    The nodes are sorted into ranges; the number of nodes in the ranges before, one number per
    range and tree, turns a place in the range into one in the tree."""
    in_order = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(in_order.withColumn("row", F.monotonically_increasing_id()), folder, name)
    part = F.shiftright("row", 33)
    ranges = rows.groupBy("tree", part.alias("part")).agg(
        F.min("row").alias("first"), F.count("*").alias("n")
    )
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "tree", "part", F.sum("n").over(tree).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
    )
    placed = rows.withColumn("part", part).join(ranges, ["tree", "part"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def equal_runs(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple[int, int]]:
    """Start and end of every run of neighbouring rows that agree in ``columns``."""
    border = np.zeros(max(len(batch) - 1, 0), bool)
    for name in columns:
        values = batch[name]
        border |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    starts = [0, *(np.flatnonzero(border) + 1).tolist(), len(batch)]
    yield from zip(starts, starts[1:], strict=False)


def grown(nodes: DataFrame, folder: str, height: int = BLOCK_HEIGHT) -> DataFrame:
    """Builds the trees of ``nodes`` (``tree``, ``place``, ``size``, ``digest``, others) and adds
    each node's ``witness`` and its tree's ``top``."""
    in_blocks = nodes.withColumn("block", F.shiftright("place", height))
    in_blocks = in_blocks.repartition("tree", "block").sortWithinPartitions("tree", "place")
    schema = StructType([*in_blocks.schema, *StructType.fromDDL("witness binary, top string")])

    def build(block: pa.Table) -> Iterator[pa.RecordBatch]:
        """Adds the witnesses within a block and, at its first node, its root."""
        tree = OpenTree()
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        top = tree.close(height if block["size"][0].as_py() > 1 << height else 0)
        witnesses = pa.array(map(bytes, tree.witnesses), pa.binary())
        tops = pa.array([top] + [None] * (len(block) - 1), pa.string())
        yield from block.append_column("witness", witnesses).append_column("top", tops).to_batches()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            for start, end in equal_runs(batch, "tree", "block"):
                key = batch["tree"][start], batch["block"][start]
                if held and key != current:
                    yield from build(pa.Table.from_batches(held))
                    held = []
                current = key
                held.append(batch.slice(start, end - start))
        if held:
            yield from build(pa.Table.from_batches(held))

    built = stored(in_blocks.mapInArrow(blocks, schema), folder, "blocks")
    tops = built.where("top is not null").select(
        "tree", F.col("block").alias("place"),
        F.shiftright(F.col("size") + ((1 << height) - 1), height).alias("size"),
        F.col("top").alias("digest"),
    )
    if built.where(F.col("size") > 1 << height).isEmpty():
        above = tops.select(
            "tree", F.col("place").alias("block"), F.lit(b"").alias("upper"), F.col("digest").alias("top")
        )
    else:
        above = grown(tops, f"{folder}/above", height).select(
            "tree", F.col("place").alias("block"), F.col("witness").alias("upper"), "top"
        )
    return built.drop("top").join(above, ["tree", "block"]).select(
        *nodes.columns, F.concat("witness", "upper").alias("witness"), "top"
    )


def merkle_manifest(
    documents: DataFrame, carry: Sequence[str] = (), folder: str | None = None
) -> DataFrame:
    """``doc_id`` and the ``carry`` columns of every document with its ``leaf``, the root of its
    language (``subroot``), the ``root`` of the table, and its ``witness``: the neighbours within
    the language (``place``, ``size``, ``near``) and among the languages (``lang_place``,
    ``lang_size``, ``far``)."""
    folder = folder or new_run_dir(documents.sparkSession, "manifest")
    # The order of the trees: no language first, then the languages by their bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    carried = [F.col(name).alias(f"carried_{i}") for i, name in enumerate(carry)]
    leaves = stored(
        documents.select(tree.alias("tree"), "doc_id", leaf_digest().alias("digest"), *carried),
        folder, "leaves",
    )
    places = numbered(leaves, ["doc_id", "digest"], folder, "order")
    trees = stored(grown(places, f"{folder}/languages"), folder, "witnesses")
    subroots = trees.where("place = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest")
    )
    table = grown(numbered(subroots, ["name"], folder, "language-order"), f"{folder}/table").select(
        F.col("name").alias("tree"), F.col("top").alias("root"),
        F.struct(
            F.col("place").alias("lang_place"), F.col("size").alias("lang_size"),
            F.col("witness").alias("far"),
        ).alias("_far"),
    )
    return trees.join(table, "tree").select(
        "doc_id", *[F.col(f"carried_{i}").alias(name) for i, name in enumerate(carry)],
        F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.struct("place", "size", F.col("witness").alias("near"), "_far.*").alias("witness"),
    )


def witness_digest(witness: Column | str = "witness") -> Column:
    """Checksum of a witness: of its digests from the leaf to the root."""
    w = F.col(witness) if isinstance(witness, str) else witness
    return F.sha2(F.lower(F.concat(F.hex(w["near"]), F.hex(w["far"]))), 256)


def folded_root(leaf: Column | str, witness: Column | str = "witness") -> Column:
    """The root that a leaf leads to with its witness: the manifest's, if the row is unchanged."""

    @F.pandas_udf("string")
    def folded(leaves: pd.Series, witnesses: pd.DataFrame) -> pd.Series:
        names = ("place", "size", "near", "lang_place", "lang_size", "far")
        rows = zip(leaves, *[witnesses[name] for name in names], strict=True)
        return pd.Series(
            [
                fold(fold(digest, place, size, near), lang_place, lang_size, far)
                for digest, place, size, near, lang_place, lang_size, far in rows
            ],
            dtype=object,
        )

    return folded(leaf, witness)
