"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setlist.sources.tables import new_run_dir


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Writes an intermediate result to the shared folder and reads it back, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def split_repeated(df: DataFrame, key: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose key no other row has (or is null), and those that share theirs. The few
    shared keys are stored, so that the rows need no shuffle to be told apart."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    repeated = stored(counts.where("count > 1").select(key), folder, "repeated")
    return df.join(repeated, key, "left_anti"), df.join(repeated, key, "left_semi")


def connected_components(links: DataFrame, folder: str | None = None) -> DataFrame:
    """Returns ``node`` and ``component``, the smallest node reachable from it, for every node
    of ``links`` (columns ``a`` and ``b``, integers).

    Links are rewired towards smaller nodes until every component is a star around its
    smallest node. Each round has two steps: first every node's larger neighbours, then the
    node and its smaller neighbours, are linked to the smallest node around it. The number of
    rounds grows with the logarithm of the longest path; no component is gathered in one task.
    """
    folder = folder or new_run_dir(links.sparkSession, "components")
    a, b, least = F.col("a"), F.col("b"), F.col("least")
    edges = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a != b).distinct(),
        folder, "round-0",
    )
    before, turn = None, 0
    while True:
        measure = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = tuple(edges.agg(F.count("*"), measure).first())
        if now == before or not now[0]:
            break
        before, turn = now, turn + 1
        both = edges.union(edges.select(b, a))
        nearest = both.groupBy("a").agg(F.least(a, F.min("b")).alias("least"))
        larger = both.join(nearest, "a").where(b > a).select(b.alias("a"), least.alias("b"))
        larger = larger.where(a != b).distinct()
        nearest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(nearest, "a").where(b != least).select(b.alias("a"), least.alias("b"))
        edges = stored(
            smaller.union(nearest.select("a", least.alias("b"))).distinct(), folder, f"round-{turn}"
        )
    centres = edges.select(b.alias("node"), b.alias("component")).distinct()
    return edges.select(a.alias("node"), b.alias("component")).union(centres)
