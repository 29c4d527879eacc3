"""Map CSV fields to schema columns using each file's own header.

Header matching ignores order, case and quoting. Files with different layouts are parsed in a single scan: each line
is split into strings, which are then mapped to columns using the layout of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavetally.bounds import broadcast_if_small
from wavetally.schema import OPTIONAL_COLUMNS, PUBLISHED_HEADERS
from wavetally.session import materialize
from wavetally.sources.csv_records import (
    MAX_FIELDS,
    QUOTED_PATTERN,
    parse_records_with_layout,
)

_HEADER_BY_COLUMN = {name: header.upper() for header, name in PUBLISHED_HEADERS.items()}


class InvalidHeaderError(ValueError):
    """Raised when a file's header is missing a required column, has duplicate columns or has too many columns."""


def parse_by_header(
    lines_df: DataFrame, headers_df: DataFrame, schema: StructType
) -> DataFrame:
    """Like ``parse_records``, but take each line's field order from its file's header.

    Both DataFrames need ``file_id`` and ``line_text``. Headers are validated eagerly, and each line must have as many
    fields as its header. The record's last field, ``extras``, is a sorted array of ``NAME=value`` entries for the
    non-null fields that are not in the schema.
    """
    layouts_df = materialize(_resolve_layouts(headers_df, schema))
    max_fields, error = layouts_df.select(F.max("n_fields"), F.min("problem")).first()
    if error:
        raise InvalidHeaderError(error)
    joined_df = lines_df.join(
        broadcast_if_small(layouts_df.drop("problem")), "file_id", "left"
    )
    missing_header_error = F.raise_error(
        F.format_string("File %s has no header", "file_id")
    )
    checked_df = joined_df.withColumn(
        "n_fields", F.coalesce("n_fields", missing_header_error)
    )
    return parse_records_with_layout(checked_df, schema, max_fields or 1).select(
        *lines_df.columns, "reason", "record"
    )


def _resolve_layouts(headers_df: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's ``n_fields``, column indexes (``places``), extra fields (``further``) and any ``problem``."""
    expected = {
        name: _HEADER_BY_COLUMN.get(name, name.upper()) for name in schema.names
    }
    required = [
        header for name, header in expected.items() if name not in OPTIONAL_COLUMNS
    ]
    indexed = F.transform(
        "headings",
        lambda name, index: F.struct(name.alias("name"), index.alias("place")),
    )
    missing = F.array_except(F.lit(required), "headings")
    duplicates = F.filter(
        indexed,
        lambda field: F.array_position("headings", field["name"]) <= field["place"],
    )["name"]
    error = (
        F.when(F.size("headings") >= MAX_FIELDS, F.lit("has too many columns"))
        .when(
            F.size(missing) > 0,
            F.concat(F.lit("lacks the required column "), F.array_join(missing, ", ")),
        )
        .when(
            F.size(duplicates) > 0,
            F.concat(F.lit("names a column twice: "), F.array_join(duplicates, ", ")),
        )
    )
    return headers_df.select(
        "file_id", _parse_header_fields().alias("headings")
    ).select(
        "file_id",
        F.size("headings").alias("n_fields"),
        F.transform(
            F.lit(list(expected.values())),
            lambda name: F.array_position("headings", name) - 1,
        )
        .cast("array<int>")
        .alias("places"),
        F.filter(indexed, lambda field: ~field["name"].isin(*expected.values())).alias(
            "further"
        ),
        F.concat(F.format_string("File %s ", "file_id"), error).alias("problem"),
    )


def _parse_header_fields() -> Column:
    """Split ``line_text`` into unquoted, uppercase field names, stripping any byte-order mark."""
    line = F.concat(
        F.lit(","), F.regexp_replace("line_text", "^\N{BYTE ORDER MARK}", "")
    )
    fields = F.regexp_extract_all(line, F.lit(f',((?:[^,"]++|{QUOTED_PATTERN})*+)'), 1)

    def normalize_field(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, r'^"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.upper(F.when(field.startswith('"'), unquoted).otherwise(field))

    return F.transform(fields, normalize_field)
