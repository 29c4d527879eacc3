"""Strict reader for taxonomy CSV files.

A *source* is either a path to the files or a DataFrame of their contents (``file_id, file_bytes``).
Text fields may contain line breaks, so a record may span multiple lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavetally.functions.evaluation import evaluate_once
from wavetally.schema import TAXONOMY_SCHEMA
from wavetally.session import ensure_parallelism
from wavetally.sources.csv_records import QUOTED_PATTERN, parse_records
from wavetally.sources.headers import parse_by_header
from wavetally.sources.lines import read_quoted_records

DEFAULT_ENCODING = "ISO-8859-1"

# Matches everything up to the next unquoted CRLF or LF.
_RECORD_PATTERN = rf'(?:[^"\r\n]++|{QUOTED_PATTERN}|\r(?!\n))++'


def read_taxonomy_csv(
    spark: SparkSession,
    source: str | DataFrame,
    schema: StructType = TAXONOMY_SCHEMA,
    encoding: str = DEFAULT_ENCODING,
    by_header: bool = True,
) -> DataFrame:
    """Read taxonomy records. Any malformed record fails the job, regardless of which rows or columns are selected.

    Parsing is strict because skipping a taxonomy record would silently drop a question from every score. With
    ``by_header``, fields are mapped by name and extra fields are ignored; otherwise they follow ``schema`` order.
    """
    records = read_numbered_records(spark, source, encoding)
    body = records.where("line_no <> 1")
    parsed = (
        parse_by_header(body, records.where("line_no = 1"), schema)
        if by_header
        else parse_records(body, schema)
    )
    parse_error = F.raise_error(
        F.format_string(
            "Malformed taxonomy record %d of file %s: %s",
            "line_no",
            "file_id",
            "reason",
        )
    )
    return parsed.select(
        evaluate_once(
            F.when(F.isnull("reason"), F.col("record")).otherwise(parse_error)
        )
    ).drop("extras")


def read_numbered_records(
    spark: SparkSession, source: str | DataFrame, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Return the unparsed records of a source as ``file_id, line_no, line_text``, skipping blank lines.

    The files are published as Latin-1 even when they start with a UTF-8 byte-order mark, so the BOM is
    stripped and not used to detect the encoding.
    """
    if not isinstance(source, DataFrame):
        return read_quoted_records(spark, source, encoding)
    body = F.expr(
        "if(startswith(file_bytes, X'EFBBBF'), substring(file_bytes, 4), file_bytes)"
    )
    records = F.regexp_extract_all(F.decode(body, encoding), F.lit(_RECORD_PATTERN), 0)
    non_blank = F.filter(records, lambda record: F.ltrim(record) != "")
    numbered = source.select("file_id", F.posexplode(non_blank))
    return ensure_parallelism(
        numbered.selectExpr("file_id", "pos + 1L AS line_no", "col AS line_text")
    )
