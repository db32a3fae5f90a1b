"""CSV records assembled from numbered text lines.

Export files arrive as lines (file, line number, text). A record whose quoted field holds
a line break spans several lines, so records are rebuilt before parsing: a line starts a
record exactly when the lines before it in its file hold an even number of double
quotes (it is outside any quoted field) and it is not empty. Each record's lines are
joined with line breaks and parsed by Spark's CSV parser (``from_csv``), which keeps
quoted commas, doubled quotes and line breaks, maps empty fields to NULL, pads short
records with NULL and drops extra fields.

The quote parity is a running sum over each file's lines in line order. It is
computed in two levels (within blocks of consecutive lines, then across a small
per-block table), so even a very large file is spread over many tasks instead of being
streamed by one, as a multi-line CSV file reader must.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches one quoted field, doubled quotes included. Written as an unrolled loop with
# possessive quantifiers: the engine then loops over long fields (descriptions of many
# kilobytes) instead of recursing once per character.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def quote_count(line: Column) -> Column:
    """Number of double-quote characters in `line`."""
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def field_count(record: Column) -> Column:
    """Number of fields of a CSV record, empty ones included: commas outside quotes + 1."""
    unquoted = F.regexp_replace(record, _QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def assemble_records(
    lines: DataFrame,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    text_col: str = "line",
    block_lines: int = 4096,
) -> DataFrame:
    """Group numbered lines into CSV records: (file_name, first_line_no, record, is_header).

    Empty lines outside quoted fields are skipped; the header is each file's first
    record. The running quote parity and the running "latest record start" are computed
    in two levels, so no task has to stream a whole file: within blocks of
    `block_lines` consecutive line numbers (windows over one block), and across blocks
    from a small per-block table (one row per block) whose prefix is joined back.
    """
    lines = lines.select(
        F.col(file_col).alias("file_name"),
        F.col(line_no_col).alias("line_no"),
        F.col(text_col).alias("line"),
        F.floor(F.col(line_no_col) / F.lit(block_lines)).alias("block"),
        (quote_count(F.col(text_col)) % 2).alias("q"),
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    by_block = Window.partitionBy("file_name").orderBy("block")
    whole_file = Window.partitionBy("file_name")

    # Quote parity of all lines in earlier blocks of the same file.
    block_parity = lines.groupBy("file_name", "block").agg((F.sum("q") % 2).alias("bq"))
    block_parity = block_parity.select(
        "file_name",
        "block",
        F.coalesce(F.sum("bq").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("q_before_block"),
    )
    marked = lines.join(block_parity, ["file_name", "block"]).withColumn(
        "outside_quotes",
        (F.col("q_before_block") + F.coalesce(F.sum("q").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) % 2 == 0,
    )
    marked = marked.withColumn(
        "start", F.when(F.col("outside_quotes") & (F.col("line") != ""), F.col("line_no"))
    ).withColumn("start_in_block", F.max("start").over(in_block.rowsBetween(Window.unboundedPreceding, 0)))

    # The last record start in earlier blocks, and the file's first record start.
    block_starts = marked.groupBy("file_name", "block").agg(
        F.max("start").alias("last_start"), F.min("start").alias("first_start")
    )
    block_starts = block_starts.select(
        "file_name",
        "block",
        F.max("last_start").over(by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("carried_start"),
        F.min("first_start").over(whole_file).alias("file_first_start"),
    )
    assigned = (
        marked.join(block_starts, ["file_name", "block"])
        .withColumn("first_line_no", F.coalesce("start_in_block", "carried_start"))
        .where(F.col("first_line_no").isNotNull() & ~(F.col("outside_quotes") & (F.col("line") == "")))
    )
    return assigned.groupBy("file_name", "first_line_no").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]),
            "\n",
        ).alias("record"),
        (F.col("first_line_no") == F.max("file_first_start")).alias("is_header"),
    )


def ddl(schema: T.StructType) -> str:
    """DDL text of a struct schema, as from_csv takes it."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def parse_records(records: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each data record's text into the columns of `schema`, keeping columns `keep`."""
    parsed = F.from_csv(F.col("record"), ddl(schema), CSV_OPTIONS).alias("_p")
    return records.where(~F.col("is_header")).select(*keep, parsed).select(
        *keep, *[F.col(f"_p.{f.name}").alias(f.name) for f in schema.fields]
    )
