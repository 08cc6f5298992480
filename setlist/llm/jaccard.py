"""Groups of documents whose word shingles largely agree.

Two documents are linked when their shingle sets reach a Jaccard similarity. The join is exact
and never lists the pairs of a group:

1. Equal sets form one class, which its smallest document represents.
2. Every set takes its lowest shingles in hash order, more than a linked pair can differ in.
   A set with too many shingles there that no other set has cannot be linked and leaves. The
   test is repeated with all shingles of the sets that remain.
3. The remaining sets are indexed by their lowest shingles, in a prefix extended so far that a
   linked pair shares more of them than it differs in. Rare shingles are indexed alone. Frequent
   ones are indexed in combinations of two neighbours in hash order: the differences cannot
   separate all shared neighbours, so a linked pair has a combination in common.
4. Sets that meet in a bucket are compared in blocks of bounded size, first by sketches of one or
   two bits per shingle. A sketch never shows more differences than there are, so no link is lost,
   and what it leaves together is a small group. The same group of many buckets is kept once.
5. Only the groups that remain are verified with all their shingles. A group returns one link per
   set at most, enough to keep its linked sets connected.
6. The links are merged into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.llm.columns import bound_batches, in_slices
from setlist.llm.components import connected_components, split_repeated, stored
from setlist.llm.words import scramble, shingle_hashes
from setlist.sources.tables import new_run_dir

#: Share of a set examined beyond what a linked pair can differ in (step 2), in percent.
EXTRA_PERCENT = 10
COUNTED_BITS = 44
#: A shingle in more sets than this is frequent.
FREQUENT = 16
#: Bounds of a block of sets that are compared with each other.
BLOCK_SHINGLES, BLOCK_SETS = 200_000, 1000
COLUMNS = 4096
#: Least number of bits of a sketch.
SKETCH_BITS = 64


def may_differ(size, percent: int):
    """How many shingles of a set of this size a linked set can lack, at most."""
    return size - (size * percent + 99) // 100


def _shingles(text: str | None, words: int) -> np.ndarray:
    return shingle_hashes((text or "").encode("utf-8", "surrogatepass").lower(), words)


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, 128-bit fingerprint and lowest shingles of every document's set."""

    @F.pandas_udf("size long, high long, low long, prefix array<long>")
    def sign(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(texts):
            rows = []
            for text in batch:
                found = _shingles(text, words)
                bits = found.view(np.uint64)
                high, low = (
                    int(scramble(bits ^ np.uint64(key)).sum(dtype=np.uint64).view(np.int64))
                    for key in (0x243F6A8885A308D3, 0x13198A2E03707344)
                )
                extra = -(-len(found) * EXTRA_PERCENT // 100)
                prefix = found[:may_differ(len(found), percent) + extra].copy()
                rows.append((len(found), high, low, prefix))
            yield pd.DataFrame(rows, columns=["size", "high", "low", "prefix"])

    return docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*")


def linkable(sets: DataFrame, percent: int, shingles: str) -> DataFrame:
    """The ids of sets that may have a link: few enough of their ``shingles`` are theirs alone.

    Shingles are told apart by ``COUNTED_BITS`` bits of their hash, which travel in fewer bytes.
    Shingles that fall together count as shared, so no set that has a link is lost."""
    holders = (
        sets.select("doc_id", F.explode(shingles).alias("shingle"))
        .select("doc_id", F.shiftrightunsigned("shingle", 64 - COUNTED_BITS).alias("shingle"))
        .groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    )
    alone = holders.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("alone"))
    kept = F.coalesce("alone", F.lit(0)) <= F.expr(f"size - (size * {percent} + 99) div 100")
    return sets.select("doc_id", "size").join(alone, "doc_id", "left").where(kept).select("doc_id")


def index_keys(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``size`` and ``key``: rare shingles alone, frequent ones two by two."""
    lacks = f"size - (size * {percent} + 99) div 100"
    differs = f"((100 - {percent}) * size + {percent} - 1) div {percent}"
    prefix = F.slice("shingles", F.lit(1), F.expr(f"cast({lacks} + {differs} + 2 as int)"))
    entries = sets.select("doc_id", "size", F.explode(prefix).alias("key"))
    held = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = entries.join(held, "key")
    frequent = (
        shared.where(F.col("n") > FREQUENT)
        .groupBy("doc_id", "size").agg(F.array_sort(F.collect_list("key")).alias("keys"))
    )
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("keys") - 1),
        lambda i: F.xxhash64(F.element_at("keys", i), F.element_at("keys", i + 1)),
    )
    return shared.where(F.col("n") <= FREQUENT).select("doc_id", "size", "key").union(
        frequent.where(F.size("keys") > 1).select("doc_id", "size", F.explode(pairs).alias("key"))
    )


def sketch(shingles: np.ndarray) -> bytes:
    """One bit for every value of the shingles' last bits: whether an odd number of them has it.
    Each shingle that only one of two sets has changes one bit at most."""
    bits = max(SKETCH_BITS, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount(shingles & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def connected(linked: np.ndarray) -> Iterator[np.ndarray]:
    """The positions of each connected group of a symmetric matrix of links."""
    waiting = np.ones(len(linked), bool)
    for first in range(len(linked)):
        if waiting[first]:
            waiting[first] = False
            reached = edge = np.array([first])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & waiting)
                waiting[edge] = False
                reached = np.append(reached, edge)
            yield reached


def sketched_groups(sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[np.ndarray]:
    """Positions of the sets that may be linked, in groups that no link leaves."""
    words = [np.frombuffer(x, np.uint64) for x in sketches]
    widths = np.array([len(x) for x in words])
    linked = np.zeros((len(words), len(words)), bool)
    for width in np.unique(widths):
        # Linked sets have sketches of the same width, or one is twice as wide and is folded.
        here = np.flatnonzero((widths == width) | (widths == 2 * width))
        bits = np.stack([
            words[i] if widths[i] == width else words[i][:width] ^ words[i][width:] for i in here
        ])
        for i, own in zip(here, bits, strict=True):
            differ = np.bitwise_count(own ^ bits).sum(axis=1, dtype=np.int64)
            linked[i, here] |= (100 + percent) * differ <= (100 - percent) * (sizes[i] + sizes[here])
    return [group for group in connected(linked) if len(group) > 1]


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the given sets just as all their similarities do."""
    sizes = np.array([len(x) for x in sets])
    _, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(held > 1, np.cumsum(held > 1) - 1, -1)[place]
    row = np.repeat(np.arange(len(sets)), sizes)[column >= 0]
    column = column[column >= 0]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        here = (column >= start) & (column < start + COLUMNS)
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[row[here], column[here] - start] = 1
        common += part @ part.T
    linked = np.empty(common.shape, bool)
    for i, shared in enumerate(common.astype(np.int32)):
        linked[i] = 100 * shared.astype(np.int64) >= percent * (sizes[i] + sizes - shared)
    return [
        (int(ids[i]), int(ids[group[0]])) for group in connected(linked) for i in group[1:]
    ]


def overlap_links(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the sets connected by similarity.

    ``sets`` holds ``doc_id``, ``size``, ``sketch`` and ``shingles`` in ascending order, each set
    once.
    """
    keys = stored(index_keys(sets, percent), folder, "keys")
    # Buckets around the same smallest set are compared together: near copies share many.
    rank = F.shiftleft(F.col("size"), 32) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    centres = keys.groupBy("key").agg(
        F.count("*").alias("n"), F.min_by("doc_id", rank).alias("centre")
    ).where("n > 1")
    members = stored(
        keys.join(centres, "key").select("doc_id", "size", "centre").distinct(), folder, "members"
    )
    blocks = members.groupBy("centre").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).alias("blocks")
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    # Two blocks are compared together, which covers each of them as well.
    others = F.expr("filter(sequence(0L, blocks - 1), x -> x != own or blocks = 1)")
    placed = (
        members.join(blocks, "centre").withColumn("own", own)
        .select("doc_id", "centre", "own", F.explode(others).alias("other"))
        .select("doc_id", "centre", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def meet(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["doc_id"].to_numpy()
        found = sketched_groups(block["size"].to_numpy(), block["sketch"].tolist(), percent)
        # Equal groups get equal names; groups that fall together are only verified together.
        names = [scramble(ids[x].view(np.uint64)).sum(dtype=np.uint64).view(np.int64) for x in found]
        return pd.DataFrame({
            "doc_id": ids[np.concatenate([np.zeros(0, np.int64), *found])],
            "party": np.repeat(np.array(names, np.int64), [len(x) for x in found]),
        })

    def verify(party: pd.DataFrame) -> pd.DataFrame:
        links = spanning_links(party["doc_id"].to_numpy(), party["shingles"].tolist(), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    parties = stored(
        placed.join(sets.select("doc_id", "size", "sketch"), "doc_id")
        .groupBy("centre", "i", "j").applyInPandas(meet, "doc_id long, party long").distinct(),
        folder, "parties",
    )
    return (
        parties.join(sets.select("doc_id", "shingles"), "doc_id")
        .groupBy("party").applyInPandas(verify, "a long, b long")
    )


def similar_groups(
    df: DataFrame,
    words: int = 5,
    percent: int = 80,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Returns ``doc_id``, ``n_shingles`` and ``component_id`` for every document.

    A document's set holds its distinct runs of ``words`` words, with A-Z in lower case; one
    with fewer words has its whole sequence as its only shingle. Documents whose sets have a
    Jaccard similarity of at least ``percent`` / 100 are linked; ``component_id`` is the
    smallest id that links lead to. Null texts and texts without words have an empty set and
    stay alone. ``doc_id`` is an integer key; rows with a null id stay alone with a null
    component, and rows that share an id are in one group.
    """
    bound_batches(df.sparkSession)
    folder = new_run_dir(df.sparkSession, "similar-groups")
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = stored(signatures(docs, words, percent), folder, "signatures")
    filled = signed.where("size > 0 and doc_id is not null")
    same = ["size", "high", "low"]
    first = filled.groupBy(*same).agg(F.min("doc_id").alias("first"))
    copies = stored(
        filled.select("doc_id", *same).join(first, same)
        .select(F.col("doc_id").alias("a"), F.col("first").alias("b")),
        folder, "copies",
    )
    # The ids that leave and those that stay are stored before the sets are told apart by them:
    # the few ids travel then, not the sets.
    spoken_for = stored(
        copies.groupBy(F.col("a").alias("doc_id")).agg(F.every(F.expr("a != b")).alias("copy"))
        .where("copy").select("doc_id"),
        folder, "spoken-for",
    )
    # An id with several texts is one document here.
    classes = filled.join(spoken_for, "doc_id", "left_anti")
    found = stored(linkable(classes, percent, "prefix"), folder, "linkable")

    @F.pandas_udf("shingles array<long>, sketch binary")
    def whole_set(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in in_slices(texts):
            sets = [_shingles(text, words) for text in batch]
            yield pd.DataFrame({"shingles": sets, "sketch": [sketch(x) for x in sets]})

    def sets_of(chosen: DataFrame) -> DataFrame:
        # Empty sets are told by their texts: a condition on the shingles would be applied before
        # the join, and all texts would be cut into shingles for it.
        return (
            chosen.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).join(found, "doc_id", "left_semi")
            .select("doc_id", whole_set("text").alias("s")).select("doc_id", "s.*")
            .withColumn("size", F.size("shingles").cast("long"))
        )

    single, repeated = split_repeated(docs, "doc_id", folder)
    sets = stored(
        sets_of(single).unionByName(sets_of(repeated).dropDuplicates(["doc_id"])), folder, "candidates"
    )
    # Now that all shingles are known, the same test removes what only shares a passage.
    kept = stored(linkable(sets, percent, "shingles"), folder, "kept")
    links = stored(
        overlap_links(sets.join(kept, "doc_id", "left_semi"), percent, folder), folder, "links"
    )
    groups = connected_components(links.union(copies.where("a != b")), f"{folder}/components")
    return (
        signed.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id", F.col("size").alias("n_shingles"),
            F.coalesce("component", "doc_id").alias("component_id"),
        )
    )
