"""Read text files as numbered lines, in parallel even within a single large file.

Values that depend on all preceding lines are aggregated per file block, then combined with a running sum over blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wavetally.bounds import broadcast_if_small
from wavetally.session import materialize

_BLOCK_KEYS = ["file_id", "block"]


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read one row per line, with ``file_id`` (the file path), ``block`` (the block's offset) and ``line_text``.

    Lines end with LF or CRLF; any other carriage return is preserved. A byte-order mark is dropped.
    """
    strip_cr_expr = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    return _scan_text(reader, path, encoding).withColumn(
        "line_text", F.expr(strip_cr_expr)
    )


def get_first_lines(scan_df: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``line_text`` for each file's first line, taken from the block at offset 0."""
    first_line = F.min_by("line_text", "serial").alias("line_text")
    return (
        _add_sequence_ids(scan_df.where("block = 0")).groupBy("file_id").agg(first_line)
    )


def add_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Number the lines of each file, returning ``file_id``, a one-based ``line_no`` and ``line_text``."""
    lines_df = materialize(_add_sequence_ids(scan_df))
    offsets_df = _aggregate_blocks(lines_df).select(*_BLOCK_KEYS, _line_number_offset())
    joined_df = lines_df.join(broadcast_if_small(offsets_df), _BLOCK_KEYS)
    return joined_df.selectExpr("file_id", "serial + shift AS line_no", "line_text")


def read_numbered_lines(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the files at ``path`` and number their lines with ``add_line_numbers``."""
    return add_line_numbers(scan_lines(spark.read, path, encoding))


def read_quoted_records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Like ``read_numbered_lines``, but keep line breaks inside double quotes within a single ``line_text``.

    Blank lines are dropped, and numbering starts at each file's first non-blank line.
    """
    # A line with an odd number of quotes either opens or closes a multiline record.
    quote_parity = F.expr("""regexp_count(line_text, '"') % 2""")
    lines_df = materialize(
        _add_sequence_ids(_scan_text(spark.read, path, encoding))
    ).withColumn("turns", quote_parity)
    is_non_blank = ~F.col("line_text").rlike(r"^ *\r?\z")
    first_non_blank = F.min(F.when(is_non_blank, F.col("serial"))).alias("first_filled")
    blocks_df = _aggregate_blocks(
        lines_df, F.sum("turns").alias("turns"), first_non_blank
    ).select("*", _line_number_offset())
    # Fail fast on an unclosed quote, before the rest of the file is collected into a single record.
    unclosed_quote_error = (
        "raise_error('File ' || file_id || ' ends inside a quoted field')"
    )
    offsets_df = blocks_df.selectExpr(
        *_BLOCK_KEYS,
        "shift + 1 - min(first_filled + shift) OVER (PARTITION BY file_id) AS shift",
        f"""if(sum(turns) OVER (PARTITION BY file_id) % 2 = 1, {unclosed_quote_error},
            sum(turns) OVER (PARTITION BY file_id ORDER BY block) - turns) AS earlier_turns""",
    )

    quote_toggles = F.col("earlier_turns") + F.sum("turns").over(
        Window.partitionBy(*_BLOCK_KEYS).orderBy("serial")
    )
    record_text = F.expr(
        r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n')"
    )
    return (
        lines_df.join(broadcast_if_small(offsets_df), _BLOCK_KEYS)
        .withColumns({"line_no": F.expr("serial + shift"), "so_far": quote_toggles})
        .withColumn(
            "record", F.expr("if(turns = 1 OR so_far % 2 = 1, ceil(so_far / 2), NULL)")
        )
        .groupBy("file_id", "record", F.expr("if(record IS NULL, line_no, NULL)"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.regexp_replace(record_text, r"\r\z", "").alias("line_text"),
        )
        .where(is_non_blank)
        .select("file_id", "line_no", "line_text")
    )


def _scan_text(
    reader: DataFrameReader | DataStreamReader, path: str, encoding: str
) -> DataFrame:
    """Read text, splitting on LF only. Invalid UTF-8 bytes are replaced with U+FFFD, so no rows are dropped."""
    is_utf8 = encoding.upper() == "UTF-8"
    text = (
        F.make_valid_utf8("value")
        if is_utf8
        else F.decode(F.col("value").cast("binary"), encoding)
    )
    return reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        text.alias("line_text"),
    )


def _add_sequence_ids(scan_df: DataFrame) -> DataFrame:
    """Add a ``serial`` ID that is consecutive within each block."""
    return scan_df.withColumn("serial", F.monotonically_increasing_id())


def _aggregate_blocks(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return lines_df.groupBy(*_BLOCK_KEYS).agg(
        F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"), *extra_aggs
    )


def _line_number_offset() -> Column:
    """Return the per-block offset from ``serial`` to line number, computed on the output of ``_aggregate_blocks``."""
    return F.expr(
        "sum(n_lines) OVER (PARTITION BY file_id ORDER BY block) - last_serial AS shift"
    )
