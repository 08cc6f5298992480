"""Helpers for column expressions."""

from __future__ import annotations

import builtins
import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, computed once: an expression named inside the function
    of a ``transform`` would be evaluated anew for every element."""
    return F.transform(F.array(value), body)[0]


#: Bytes of rows that Spark hands to a Python worker at a time.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession, most: int = BATCH_BYTES) -> None:
    """Bounds the batches of the session's Python functions by bytes; a lower bound stays. Spark
    counts rows alone by default, and 10,000 whole texts at a time fill the memory of the executor
    and of its Python workers, several times over."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = int(spark.conf.get(name).removesuffix("b"))
    if not 0 < now <= most:
        spark.conf.set(name, most)


SLICE_ROWS = 500


def in_slices(batches: Iterator[pd.Series], rows: int = SLICE_ROWS) -> Iterator[pd.Series]:
    """Cuts the batches of an iterator function into smaller ones, so that a Python worker
    holds the results of few texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def shared_in_worker(key: str, make: Callable[[], object]) -> object:
    """One object that the tasks of a Python worker share; asking for another one frees it.

    Functions that travel to the workers by value bring their own module variables along, so the
    object is kept with the interpreter's."""
    kept = vars(builtins).setdefault("_shared_between_tasks", {})
    if key not in kept:
        kept.clear()
        kept[key] = make()
    return kept[key]


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Switches off the search for reference cycles, which takes a sixth of the time of code that
    remembers many small objects and makes no cycles."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()
