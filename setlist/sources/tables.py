"""Reading the playlist tables and publishing results: tables, views and documentation."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from setlist.functions.names import quote_name, sql_string


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table stored as ``<dir>/<name>.parquet`` (a file or a folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs and streaming state: the session's checkpoint
    folder (``spark.checkpoint.dir``). Only when none is set is one chosen, under the
    warehouse folder, and registered as the session's checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    chosen = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(chosen)
    return chosen


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark)}/setlist/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def append_rows(df: DataFrame, path: str) -> None:
    """Appends rows to the table at ``path`` as one run in a folder of its own. The run is written
    under a name that readers ignore and takes its place once it is complete, so rows of a run
    that broke off are never read."""
    name = f"run-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/_writing-{name}")
    move_folder(df.sparkSession, f"{path}/_writing-{name}", f"{path}/{name}")


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Renames a folder written by this run (Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(path)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(source, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"{path} could not be moved to {target}")


def complete_runs(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete runs appended to ``path``."""
    runs = [name for name in list_folders(spark, path) if name.startswith("run-")]
    return sorted(run for run in runs if is_file(spark, f"{path}/{run}/_SUCCESS"))


def read_appended(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of all complete runs appended to ``path``; None when there is none."""
    complete = [f"{path}/{run}" for run in complete_runs(spark, path)]
    return spark.read.parquet(*complete) if complete else None


def publish_view(
    spark: SparkSession,
    name: str,
    columns: Mapping[str, str],
    path: str,
    description: str | None = None,
    column_docs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publishes a view over the Parquet data at ``path`` in the catalog, with its descriptions,
    and returns it. ``columns`` gives each column's SQL expression.

    The catalog stores the view as SQL text, so it outlasts the session, and every query lists
    the files at ``path`` anew."""
    docs = column_docs or {}
    header = ", ".join(
        quote_name(c) + (f" COMMENT {sql_string(docs[c])}" if docs.get(c) is not None else "")
        for c in columns
    )
    comment = f" COMMENT {sql_string(description)}" if description else ""
    body = ", ".join(f"{expression} AS {quote_name(c)}" for c, expression in columns.items())
    view = catalog_name(spark, name)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} ({header}){comment} AS SELECT {body} FROM parquet.{quote_name(path)}"
    )
    return spark.table(view)


def register_external_table(spark: SparkSession, name: str, path: str) -> None:
    """Makes the Parquet data at ``path`` a catalog table without touching its files. An
    existing external table of that name is re-pointed; a managed one is an error."""
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if table.tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if spark.table(name).schema == spark.read.parquet(path).schema:
            # Same columns: re-point the table in one catalog change.
            spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION {sql_string(path)}")
            spark.sql(f"REFRESH TABLE {quote_name(name)}")
            return
        # Other columns: the catalog entry is replaced; an external table's files stay.
        spark.sql(f"DROP TABLE {quote_name(name)}")
        spark.sql(f"CREATE TABLE {quote_name(name)} USING parquet LOCATION {sql_string(path)}")
    else:
        spark.sql(
            f"CREATE TABLE {quote_name(name)} USING parquet LOCATION {sql_string(path)}"
        )


def document_table(
    spark: SparkSession,
    name: str,
    description: str | None,
    column_docs: Mapping[str, str],
) -> None:
    """Stores a table description and column descriptions in the catalog; rows are not
    rewritten."""
    if description is not None:
        spark.sql(f"COMMENT ON TABLE {quote_name(name)} IS {sql_string(description)}")
    existing = {c.name for c in spark.catalog.listColumns(name)}
    for column, doc in column_docs.items():
        if column in existing and doc is not None:
            spark.sql(
                f"ALTER TABLE {quote_name(name)} ALTER COLUMN {quote_name(column)} "
                f"COMMENT {sql_string(doc)}"
            )


COLUMN_LISTING_SCHEMA = "column_name string, ordinal bigint, data_type string, comment string"


def column_listing(spark: SparkSession, name: str) -> DataFrame:
    """The catalog's listing of a table or view: column_name, 1-based ordinal, data_type as
    Spark DDL and the stored comment."""
    rows = [
        (c.name, i, c.dataType, c.description)
        for i, c in enumerate(spark.catalog.listColumns(name), start=1)
    ]
    return spark.createDataFrame(rows, COLUMN_LISTING_SCHEMA)


CATALOG_DATABASE = "setlist"


def catalog_name(spark: SparkSession, name: str, database: str = CATALOG_DATABASE) -> str:
    """``database.name`` for a published table, creating the database (located under the
    shared work folder) on first use, so published tables never collide with a caller's
    own tables or views."""
    location = f"{work_dir(spark)}/setlist/catalog/{database}.db"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {sql_string(location)}"
    )
    return f"{quote_name(database)}.{quote_name(name)}"


def published_tables_dir(spark: SparkSession) -> str:
    """Where published tables keep their versions, under the shared work folder."""
    return f"{work_dir(spark)}/setlist/tables"


def publish_table(
    df: DataFrame, name: str, root: str | None = None, partition_by: tuple[str, ...] = ()
) -> str:
    """Replaces the catalog table ``name`` in full: the rows are written to a new version
    folder, then the table is pointed at it. Readers never see a half-written table, and a
    failed write leaves the previous version in place. Returns the new version's path."""
    spark = df.sparkSession
    base = (root or published_tables_dir(spark)).rstrip("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{base}/{name}/v{stamp}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if not partition_by:
        register_external_table(spark, catalog_name(spark, name), path)
    return path


def register_table_at(spark: SparkSession, name: str, path: str, schema_ddl: str) -> None:
    """Points the catalog table ``name`` at ``path`` and all folders in it, with an explicit
    schema, so a folder that holds no rows yet is a valid empty table."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if spark.table(name).schema.simpleString() == T.StructType.fromDDL(schema_ddl).simpleString():
            # Same columns: re-point the table in one catalog change.
            spark.sql(f"ALTER TABLE {quote_name(name)} SET LOCATION {sql_string(path)}")
            spark.sql(f"REFRESH TABLE {quote_name(name)}")
            return
        spark.sql(f"DROP TABLE {quote_name(name)}")
    spark.sql(
        f"CREATE TABLE {quote_name(name)} ({schema_ddl}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION {sql_string(path)}"
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file rather than a folder (Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def count_files(spark: SparkSession, path: str) -> int:
    """Number of files at ``path`` and in its sub-folders (Hadoop file system)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(p).getFileCount()


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: a table folder as it is, a single file as a
    pattern that matches only that file."""
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (Hadoop file system); empty when it is absent."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def latest_version(
    spark: SparkSession, path: str, prefix: str = "batch_id=", below: int | None = None
) -> str | None:
    """The complete version folder (``<prefix><n>`` with a ``_SUCCESS`` marker) with the
    highest n under ``path`` (only n < ``below`` when given), or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    versions = []
    for name in list_folders(spark, path):
        if name.startswith(prefix) and name[len(prefix):].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS")
            n = int(name[len(prefix):])
            if (below is None or n < below) and marker.getFileSystem(conf).exists(marker):
                versions.append(n)
    return f"{path}/{prefix}{max(versions)}" if versions else None
