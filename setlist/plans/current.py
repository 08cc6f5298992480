"""The current table: the newest row of every playlist, as a published table.

Loads may be stamped in one order and committed in another, and a source may be corrected in
place, so neither a time mark nor a row count tells what has changed. Each refresh therefore
merges the whole source. Rows of one playlist are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from setlist.operators.history import merge_latest
from setlist.sources.tables import publish_table


def refresh_current(source: DataFrame, name: str) -> str:
    """Publishes the newest row of every playlist of ``source`` as a new version of the table
    ``name`` and returns the version's path."""
    return publish_table(merge_latest(None, source), name)
