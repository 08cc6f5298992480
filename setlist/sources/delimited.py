"""Tab-separated snapshot files, read as rows of (file_name, line_no, line).

Each file is its lines in line_no order. Line 1 is a header naming the columns; an unnamed
first header field is a row-number column. Fields are split on tabs outside double quotes
(``""`` is a quote inside a quoted field), a trailing carriage return ends the line, and
empty lines are skipped. Columns bind by header name, never by position. A quoted field may
span lines; its line breaks, tabs and carriage returns are data.

Parsing is per record with JVM regular expressions, so records of one file spread over any
number of tasks. Only files in which some line leaves a quote open need their lines joined into
records first (``join_quoted_lines``). The per-file header, one row per file, is joined back to
the data records.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setlist.layout import MISSING_VALUE_SPELLINGS
from setlist.sources.tables import new_run_dir

# One field followed by its tab: a quoted field runs to its closing quote and on to the next
# tab, anything else to the next tab.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^\t]*+|[^\t]*+)\t'
QUOTED_PATTERN = r'\A"(?:[^"]++|"")*+"\z'
# A line that starts outside quotes and ends inside a quoted field.
OPEN_QUOTE_PATTERN = (
    r'\A(?:"(?:[^"]++|"")*+"[^\t]*+\t|[^"\t][^\t]*+\t|\t)*+"(?:[^"]++|"")*+\z'
)
WHOLE_NUMBER_PATTERN = r"\A([+-]?[0-9]+)(?:\.0)?\z"
DECIMAL_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z|\A[+-]?(?:inf|Infinity)\z"

INTEGER_TYPES = ("bigint", "int", "smallint", "tinyint")
DECIMAL_TYPES = ("double", "float")

# Status reasons, in the order they are reported when several apply.
REASONS = ("missing_column", "unknown_column", "field_count", "bad_integer", "bad_value")

#: Lines of a file that are searched for open quotes together.
CHUNK_LINES = 10_000


@dataclass(frozen=True)
class FileLayout:
    """The declared columns of a file, in published order, with their Spark DDL types."""

    columns: tuple[str, ...]
    types: tuple[str, ...]

    @property
    def integer_columns(self) -> tuple[str, ...]:
        return tuple(c for c, t in zip(self.columns, self.types) if t in INTEGER_TYPES)


def unquote(field: Column) -> Column:
    """Removes enclosing double quotes and undoubles inner quotes."""
    inner = F.regexp_replace(F.regexp_extract(field, r'(?s)\A"(.*)"\z', 1), '""', '"')
    return F.when(field.rlike(QUOTED_PATTERN), inner).otherwise(field)


def null_missing(value: Column, spellings: Sequence[str] = MISSING_VALUE_SPELLINGS) -> Column:
    """NULL when the text is one of the missing-value spellings."""
    return F.when(~value.isin(*spellings), value)


def null_spellings(df: DataFrame, spellings: Sequence[str] = MISSING_VALUE_SPELLINGS) -> DataFrame:
    """Turns every missing-value spelling in the string columns of ``df`` into NULL."""
    return df.select(
        *[
            null_missing(F.col(f.name), spellings).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def split_fields(text: Column) -> Column:
    """Tab-separated fields with quoting undone; every line has at least one field."""
    raw = F.regexp_extract_all(F.concat(text, F.lit("\t")), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def opens_quote(line: Column, inside: bool = False) -> Column:
    """1 when a quoted field is still open at the end of the line, else 0; ``inside`` tells
    whether one was open before it."""
    text = F.concat(F.lit('"'), line) if inside else line
    unquoted = F.lit(1 if inside else 0)
    return F.when(F.instr(line, '"') == 0, unquoted).otherwise(text.rlike(OPEN_QUOTE_PATTERN).cast("int"))


def _with_state(df: DataFrame, within: Sequence[str], order: str) -> DataFrame:
    """Adds the quote state before every row: ``flip`` when it is ``known`` from earlier rows,
    else the state before all rows, inverted when ``flip`` is 1.

    A row sends the states outside (0) and inside (1) to ``from_0`` and ``from_1``. Where the
    two are equal the state no longer depends on what came before; where they are swapped it is
    inverted."""
    upto = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    swaps = (F.col("from_0") > F.col("from_1")).cast("int")
    fixed = F.when(
        F.col("from_0") == F.col("from_1"), F.struct(F.col("from_0").alias("state"), F.col("_swaps").alias("at"))
    )
    counted = df.withColumn("_swaps", F.sum(swaps).over(upto)).withColumns(
        {
            "_fixed": F.last(fixed, ignorenulls=True).over(before),
            "_earlier": F.coalesce(F.lag("_swaps").over(Window.partitionBy(*within).orderBy(order)), F.lit(0)),
        }
    )
    turned = F.col("_earlier") - F.coalesce(F.col("_fixed.at"), F.lit(0))
    return counted.withColumns(
        {
            "known": F.col("_fixed").isNotNull(),
            "flip": (F.coalesce(F.col("_fixed.state"), F.lit(0)) + turned) % 2,
        }
    ).drop("_swaps", "_fixed", "_earlier")


def _state(start: Column | int) -> Column:
    """The quote state before a row of ``_with_state``, from the state before all rows."""
    start = F.lit(start) if isinstance(start, int) else start
    return F.when(F.col("known"), F.col("flip")).otherwise((start + F.col("flip")) % 2)


def join_quoted_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Joins the lines of each record: file_name, line_no of its first line, line (the whole
    record) and ``unclosed``.

    Whether a line starts inside a quoted field depends on all lines before it. Every chunk of
    lines is therefore examined for both cases at once; one row per chunk then tells which case
    holds, so a file of any size is spread over many tasks. A quote that is never closed gives
    one record of its first line, marked ``unclosed``, and hides the lines after it.

    The texts are shuffled once: lines that end a record of an earlier chunk go to that chunk."""

    def chunk_of(line_no: str) -> Column:
        return F.expr(f"({line_no} - 1) div {chunk_lines}")

    quotes = [opens_quote(F.col("line")).alias("from_0"), opens_quote(F.col("line"), True).alias("from_1")]
    folder = new_run_dir(lines.sparkSession, "line-chunks")
    # Stored, so that its small size is known and the lines needn't be shuffled to meet it.
    _line_chunks(lines.select("file_name", "line_no", chunk_of("line_no").alias("chunk"), *quotes)).write.parquet(folder)
    chunks = lines.sparkSession.read.parquet(folder)
    continues = F.col("first").isNull() | (F.col("line_no") < F.col("first"))
    placed = lines.withColumn("chunk", chunk_of("line_no")).join(chunks, ["file_name", "chunk"]).where(
        "broken is null or line_no <= broken"
    ).select(
        "file_name", F.when(continues, chunk_of("carried")).otherwise(F.col("chunk")).alias("chunk"),
        "line_no", "line", "broken", *quotes,
    )
    upto = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    start = F.last(F.when(_state(0) == 0, F.col("line_no")), ignorenulls=True).over(upto)
    started = _with_state(placed, ("file_name", "chunk"), "line_no").withColumn("start", start)
    unclosed = F.coalesce(F.col("start") == F.col("broken"), F.lit(False))
    joined = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return started.groupBy("file_name", "chunk", F.col("start").alias("line_no"), unclosed.alias("unclosed")).agg(
        F.array_join(F.transform(joined, lambda x: x["line"]), "\n").alias("line")
    ).select("file_name", "line_no", "line", "unclosed")


def _line_chunks(marked: DataFrame) -> DataFrame:
    """One row per chunk of lines: ``first``, the first line in it that starts a record, ``carried``,
    the start of the record that goes on from earlier chunks, and ``broken``, the start of the
    file's record whose quotes stay open."""
    marked = _with_state(marked, ("file_name", "chunk"), "line_no")
    found = []
    for start in (0, 1):
        state = _state(start)
        after = F.when(state == 0, F.col("from_0")).otherwise(F.col("from_1"))
        starts = F.when(state == 0, F.col("line_no"))
        found += [
            F.max_by(after, "line_no").alias(f"from_{start}"), F.min(starts).alias(f"first_{start}"),
            F.max(starts).alias(f"last_{start}"),
        ]
    chunks = _with_state(marked.groupBy("file_name", "chunk").agg(*found), ("file_name",), "chunk")
    outside = _state(0) == 0
    chunks = chunks.select(
        "file_name", "chunk",
        *[F.when(outside, F.col(f"{c}_0")).otherwise(F.col(f"{c}_1")).alias(c) for c in ("from", "first", "last")],
    )
    everything = Window.partitionBy("file_name")
    earlier = everything.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.select(
        "file_name", "chunk", "first", F.last("last", ignorenulls=True).over(earlier).alias("carried"),
        F.when(F.max_by("from", "chunk").over(everything) == 1, F.max("last").over(everything)).alias("broken"),
    )


def parse_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """file_name, line_no, text (carriage return dropped), is_blank, unclosed, fields of every
    record. Only files in which a line ends inside quotes have records of several lines.

    The pass that looks for such files also keeps the first line of every file, so headers are
    read without the lines after them."""
    spark, folder = lines.sparkSession, new_run_dir(lines.sparkSession, "quoted-lines")
    first = F.when(F.col("line_no") == 1, F.struct("line"))  # not NULL even if the line is
    # Stored, so that its small size is known and the lines needn't be shuffled to meet it.
    lines.groupBy("file_name", first.alias("first")).agg(
        F.max(opens_quote(F.col("line"))).alias("opens"), F.count("*").cast("int").alias("copies")
    ).write.parquet(f"{folder}/files")
    files = spark.read.schema("file_name string, first struct<line: string>, opens int, copies int").parquet(
        f"{folder}/files"
    )
    one = F.lit(1).cast("bigint").alias("line_no")
    closed = F.lit(False).alias("unclosed")
    whole = files.where("first is not null and coalesce(opens, 0) = 0").select(
        "file_name", one, F.explode(F.array_repeat("first.line", F.col("copies"))).alias("line"), closed
    )
    later = lines.where("line_no > 1").select("file_name", "line_no", "line", closed)
    spanning = files.where("opens = 1").select("file_name", F.col("first").isNotNull().alias("in_header"))
    if spanning.isEmpty():
        whole = whole.unionByName(later)
    else:
        if not files.join(spanning, "file_name", "left_anti").isEmpty():
            whole = whole.unionByName(later.join(spanning, "file_name", "left_anti"))
        joined = join_quoted_lines(lines.join(spanning, "file_name", "left_semi"), chunk_lines)
        whole = whole.unionByName(joined.where("line_no > 1"))
        long_headers = spanning.where("in_header")
        if not long_headers.isEmpty():
            joined = join_quoted_lines(lines.join(long_headers, "file_name", "left_semi"), chunk_lines)
            whole = whole.unionByName(joined.where("line_no = 1"))
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return whole.select("file_name", "line_no", text.alias("text"), "unclosed").select(
        "file_name",
        "line_no",
        "text",
        (F.col("text") == "").alias("is_blank"),
        "unclosed",
        split_fields(F.col("text")).alias("fields"),
    )


def headers(parsed: DataFrame, layout: FileLayout) -> DataFrame:
    """One row per file: its header fields, the 1-based position of every declared column
    (0 when absent), and the declared names it lacks or adds."""
    expected = F.array(*[F.lit(c) for c in layout.columns])
    header = F.col("header")
    named = F.when(F.get(header, 0) == "", F.slice(header, 2, 1 << 30)).otherwise(header)
    return parsed.where(F.col("line_no") == 1).select(
        "file_name",
        F.col("fields").alias("header"),
    ).select(
        "file_name",
        "header",
        F.size(header).alias("header_size"),
        F.struct(*[F.array_position(header, c).alias(c) for c in layout.columns]).alias("pos"),
        F.array_except(expected, named).alias("missing_columns"),
        F.array_except(named, expected).alias("unknown_columns"),
    )


def bind_fields(
    parsed: DataFrame,
    layout: FileLayout,
    head: DataFrame | None = None,
) -> DataFrame:
    """Data records (non-blank, after the header) with one text column per declared column,
    missing-value spellings as NULL, plus ``bad_field_count``. A column absent from the header,
    or past the end of a short line, is NULL; unknown columns are ignored."""
    head = head if head is not None else headers(parsed, layout)
    data = parsed.where((F.col("line_no") > 1) & ~F.col("is_blank"))
    joined = data.join(head, "file_name", "left")
    values = [
        null_missing(F.when(F.col(f"pos.{c}") > 0, F.get(F.col("fields"), F.col(f"pos.{c}") - 1))).alias(c)
        for c in layout.columns
    ]
    bad_count = F.col("unclosed") | F.coalesce(F.size("fields") != F.col("header_size"), F.lit(True))
    return joined.select("file_name", "line_no", *values, bad_count.alias("bad_field_count"))


def typed_value(text: Column, data_type: str) -> Column:
    """Text as a value of its declared type; NULL when it is none. Whole numbers may end in
    ``.0``."""
    if data_type == "string":
        return text
    if data_type in INTEGER_TYPES:
        digits = F.regexp_extract(text, WHOLE_NUMBER_PATTERN, 1)
        return F.when(digits != "", digits).try_cast(data_type)
    if data_type in DECIMAL_TYPES:
        return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), text).try_cast(data_type)
    return text.try_cast(data_type)


def typed_rows(bound: DataFrame, layout: FileLayout) -> DataFrame:
    """Bound records with the declared columns converted to their types, ``bad_field_count``,
    and ``bad_columns``: the columns whose text is not of the declared type."""
    typed = {c: f"_typed_{i}" for i, c in enumerate(layout.columns)}
    converted = bound.select(
        "*", *[typed_value(F.col(c), t).alias(typed[c]) for c, t in zip(layout.columns, layout.types)]
    )
    bad = [
        F.when(F.col(c).isNotNull() & F.col(typed[c]).isNull(), F.lit(c))
        for c, t in zip(layout.columns, layout.types) if t != "string"
    ]
    bad_columns = F.array_compact(F.array(*bad)) if bad else F.array().cast("array<string>")
    return converted.select(
        "file_name", "line_no", *[F.col(typed[c]).alias(c) for c in layout.columns],
        "bad_field_count", bad_columns.alias("bad_columns"),
    )


def rejected_values(bound: DataFrame, layout: FileLayout) -> DataFrame:
    """Every value that is not of its column's type: file_name, line_no, column_name, value."""
    found = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(typed_value(F.col(c), t).isNull(), F.col(c)).alias("value"))
        for c, t in zip(layout.columns, layout.types) if t != "string"
    ])
    return bound.select("file_name", "line_no", F.inline(found)).where("value is not null")


def status_from_rows(typed: DataFrame, head: DataFrame, layout: FileLayout) -> DataFrame:
    """One row per file: file_name, status (``loaded``/``rejected``), reason and data_rows,
    from the headers and the typed records.

    reason is the first that applies of a declared column missing from the header, an
    unknown header column, a record whose field count differs from the header's or whose quotes
    stay open, an integer field that is not a whole number, and a value of another type that
    is none."""
    integers = F.array(*[F.lit(c) for c in layout.integer_columns]).cast("array<string>")
    bad = F.col("bad_columns")
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.max("bad_field_count").alias("_bad_count"),
        F.max(F.arrays_overlap(bad, integers)).alias("_bad_int"),
        F.max(F.size(bad) > 0).alias("_bad_value"),
    )
    files = head.select("file_name", "missing_columns", "unknown_columns").join(
        per_file, "file_name", "left"
    )
    reason = (
        F.when(F.size("missing_columns") > 0, F.lit("missing_column"))
        .when(F.size("unknown_columns") > 0, F.lit("unknown_column"))
        .when(F.col("_bad_count"), F.lit("field_count"))
        .when(F.col("_bad_int"), F.lit("bad_integer"))
        .when(F.col("_bad_value"), F.lit("bad_value"))
    )
    return files.select(
        "file_name",
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
    )


def file_status(parsed: DataFrame, layout: FileLayout) -> DataFrame:
    """Per-file status of parsed records; see ``status_from_rows``."""
    head = headers(parsed, layout)
    return status_from_rows(typed_rows(bind_fields(parsed, layout, head), layout), head, layout)


def header_drift(parsed: DataFrame, layout: FileLayout) -> DataFrame:
    """One row per (file_name, column_name): ``missing`` for a declared column absent from
    the header, ``extra`` for a header column not declared."""
    head = headers(parsed, layout)
    missing = head.select(
        "file_name", F.explode("missing_columns").alias("column_name"), F.lit("missing").alias("problem")
    )
    extra = head.select(
        "file_name", F.explode("unknown_columns").alias("column_name"), F.lit("extra").alias("problem")
    )
    return missing.unionByName(extra)


def read_delimited_files(spark: SparkSession, path: str) -> DataFrame:
    """Arrived tab-separated files under ``path`` (a file, folder or pattern) as rows of
    (file_name, line_no, line), the shape the loader parses.

    A file of any size is read in splits by many tasks. Rows are numbered in reading order
    within a split; the row counts of the splits before it, one number per split, turn that
    into the line number. A file without any line has no rows."""
    read = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = read.groupBy("file_name", "split").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    ).select(
        "file_name", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    line_no = F.col("before") + F.col("place") - F.col("first") + 1
    # One row per split; without the hint all lines would be shuffled to meet it.
    return read.join(F.broadcast(splits), ["file_name", "split"]).select(
        "file_name", line_no.alias("line_no"), "line"
    )


def write_delimited_files(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes rows as tab-separated files with a header; fields holding a tab or a quote are
    quoted with doubled quotes, NULL is written empty and white space is kept as it is."""
    (
        df.write.mode(mode)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
