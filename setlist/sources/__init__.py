"""Sources and sinks: delimited landing files, Parquet tables, views and documentation."""
