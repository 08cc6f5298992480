"""Playlist usage ELT on Spark: load, stage, derive ratios and check data quality.

The package is organised by what each piece works on:

* ``setlist.functions`` -- column expressions (token parsing, ranked labels, ratios).
* ``setlist.operators`` -- DataFrame operators (checks, quantiles, contracts, history).
* ``setlist.sources`` -- reading delimited landing files and publishing tables and views.
* ``setlist.plans`` -- the batch jobs that compose the above over the playlist tables.
* ``setlist.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
