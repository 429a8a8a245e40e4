"""Parse CSV files into records in parallel, regardless of file size or multiline values.

Spark's CSV reader assigns a whole file to one task in multiline mode. This module instead reads files as plain text
lines, in blocks. A line *toggles* the quote state if it leaves a quoted value open or closes one from an earlier line,
so a line starts inside a value if and only if an odd number of preceding lines toggle. Each task counts the toggles in
its block, and a prefix sum over one row per block gives the offsets. Only lines of multiline records are shuffled.

The format is RFC 4180 in UTF-8, with LF or CRLF line endings. A quote inside an unquoted value is treated as a
literal, unless its line could also be parsed as the end of a quoted value. Values are never trimmed or modified.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    is_valid_utf8,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)

from grantmill.operators.joins import left_join, semi_join
from grantmill.sources.scratch import materialize, materialize_with_count, release

# Two stray quotes can enclose most of a file, so records above this size are reported instead of assembled.
MAX_RECORD_BYTES = 64 << 20

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_MULTILINE_START_PATTERN = rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
_MULTILINE_END_PATTERN = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_CELL_PATTERN})*+\r?\z'

_BLOCK_KEY = ("file", "block")
_SPAN_KEY = ("place", "file", "span")


def text_lines(text_df: DataFrame, scan_id: int, line_sep: str) -> DataFrame:
    """Build the ``split_records`` input from a text scan split on ``line_sep``, with ``scan_id`` as its ``place``."""
    metadata = "_metadata.file_path AS file", "_metadata.file_block_start AS block"
    return text_df.selectExpr(
        f"{scan_id} AS place", *metadata, "value AS text"
    ).withColumn("line_end", lit(line_sep))


def split_records(
    lines: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Parse ``text_lines`` output into records with ``place``, ``file``, 1-based start ``line`` and raw ``cells``.

    ``is_header`` marks a file's first record. Blank lines before it are dropped; later ones are flagged ``is_blank``.
    ``fault`` holds the parse error of a malformed record, and is null otherwise.
    """
    numbered = _number_lines(lines)
    is_single_line = (col("n_toggled") % 2 == 0) & ~col("toggles")
    records = numbered.where(is_single_line).selectExpr(
        "place", "file", "line", "is_header", "text", "string(NULL) AS fault"
    )
    fragments, n_fragments = materialize_with_count(
        numbered.where(~is_single_line).withColumn("span", expr("n_toggled div 2"))
    )
    if n_fragments:
        records = records.unionByName(
            materialize(_assemble_multiline_records(fragments, max_record_bytes))
        )
    release(fragments)

    text = col("text")
    records = records.withColumn(
        "text", when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    )
    is_unquoted = ~text.contains('"')
    quote_aware_cells = regexp_extract_all(
        concat(text, lit(",")), lit(rf"\G({_CELL_PATTERN}),")
    )
    parse_error = (
        when(~is_valid_utf8(text), "the text is not UTF-8")
        .when(
            col("is_header") & text.rlike(r'\A(?:"[^"]*+"|[^"\r]++)*+\r'),
            "a line ends in CR alone",
        )
        .when(
            ~is_unquoted & ~text.rlike(_COMPLETE_RECORD_PATTERN),
            "a quote is out of place",
        )
    )
    return records.withColumns(
        {
            "cells": when(is_unquoted, split(text, ",")).otherwise(quote_aware_cells),
            "is_blank": text.eqNullSafe(""),
            "fault": coalesce("fault", parse_error),
        }
    ).drop("text")


def cell_value(cell: Column) -> Column:
    """Unquote and unescape a raw cell. An empty cell, quoted or not, becomes null."""
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    """Add each line's number within its file and the count of preceding lines that toggle the quote state.

    The lines are materialized with their counts, because a second scan may split the files into different blocks.
    """
    text = col("text")
    n_quotes = octet_length(text) - octet_length(replace(text, lit('"')))
    toggles = (n_quotes % 2 == 1) & text.rlike(
        f"{_MULTILINE_START_PATTERN}|{_MULTILINE_END_PATTERN}"
    )
    # Each instance of this expression counts only the rows it is evaluated for, in its lower 33 bits. Using one per
    # branch gives a running count within the partition, whereas a window function would shuffle every line.
    counter = monotonically_increasing_id
    n_toggled = when(col("toggles"), counter() % (1 << 33)).otherwise(
        col("line") - counter()
    )
    counted = materialize(
        lines.withColumns({"toggles": toggles, "line": counter()}).withColumn(
            "n_toggled", n_toggled
        )
    )

    block_stats = counted.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("n_lines"),
        F.min("line").alias("first_line"),
        F.min(when(~text.isin("", "\r"), col("line"))).alias("first_filled"),
        count_if("toggles").alias("n_toggles"),
        F.min("n_toggled").alias("first_count"),
    )
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("block")
    offsets = block_stats.withColumns(
        {
            "line_shift": F.sum("n_lines").over(running_window)
            - col("n_lines")
            - col("first_line")
            + 1,
            "count_shift": F.sum("n_toggles").over(running_window)
            - col("n_toggles")
            - col("first_count"),
        }
    ).withColumn(
        "header_line", F.min(col("first_filled") + col("line_shift")).over(file_window)
    )
    with_offsets = left_join(
        counted,
        materialize(
            offsets.select(*_BLOCK_KEY, "line_shift", "count_shift", "header_line")
        ),
        _BLOCK_KEY,
    )
    return with_offsets.where("line + line_shift >= header_line").selectExpr(
        *("place", "file", "text", "line_end", "toggles"),
        "line + line_shift AS line",
        "n_toggled + count_shift AS n_toggled",
        "line + line_shift = header_line AS is_header",
    )


def _assemble_multiline_records(
    fragments: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Concatenate the lines of each multiline record, after checking that it is closed and within the size limit."""
    parse_error = when(count_if("toggles") < 2, "a quote never closes").when(
        F.sum(octet_length("text") + 1) > max_record_bytes,
        f"a quote stays open for over {max_record_bytes} bytes",
    )
    spans = fragments.groupBy(*_SPAN_KEY).agg(
        F.min("line").alias("line"),
        bool_or("is_header").alias("is_header"),
        parse_error.alias("fault"),
    )
    record_text = expr(
        "array_join(sort_array(collect_list(struct(line, text))).text, first(line_end)) AS text"
    )
    valid_fragments = semi_join(fragments, spans.where("fault IS NULL"), _SPAN_KEY)
    return left_join(
        spans, valid_fragments.groupBy(*_SPAN_KEY).agg(record_text), _SPAN_KEY
    ).drop("span")
