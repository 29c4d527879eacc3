"""Builders for small synthetic survey publications used in tests."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wavetally.operators.panel import ItemHistory, group_history, overall_history
from wavetally.operators.taxonomy import item_taxonomy
from wavetally.schema import (
    ANSWER_COLUMNS,
    PUBLISHED_HEADERS,
    RESULTS_SCHEMA,
    TAXONOMY_SCHEMA,
)
from wavetally.spec import DEFAULT_SPEC, SurveySpec

Record = dict[str, Any]

WAVES = DEFAULT_SPEC.waves
UNIT_SCORES_SCHEMA = "org1 bigint, org2 bigint, wave int, item string, score double"


def result(
    item: str = "A",
    wave: int | None = 2019,
    answers: Sequence[int | None] = (20,) * 5,
    **values,
) -> Record:
    """Build a valid result row for the overall population. ``values`` overrides the defaults."""
    percentages = {
        "pct_positive": 40,
        "pct_neutral": 20,
        "pct_negative": 40,
        "agree": 40.0,
    }
    metrics = {
        "score100": 50,
        "score5": 3.0,
        "n_responses": 100,
        **dict(zip(ANSWER_COLUMNS, answers, strict=True)),
    }
    return {
        "wave": wave,
        "item": item,
        "org1": 0,
        "org2": 0,
        **percentages,
        **metrics,
        **values,
    }


def make_wave_series(
    item: str, scores: Sequence[int | None] = (50, 51, 52, 53), **values
) -> list[Record]:
    """Build one result row per wave for an item."""
    return [
        result(item, wave, score100=score, **values)
        for wave, score in zip(WAVES, scores, strict=True)
    ]


def listing(
    item: str, subtheme_id: int | None = 1, theme_id: int | None = 1, **values
) -> Record:
    """Build a taxonomy row for the central listing."""
    labels = {
        "item_text": f"Wording of {item}",
        "theme": f"Theme {theme_id}",
        "subtheme": f"Topic {subtheme_id}",
    }
    ids = {"theme_id": theme_id, "subtheme_id": subtheme_id}
    return {"wave": 2024, "org1": "00", "item": item, **ids, **labels, **values}


def make_revision(
    revision_id: int, hour: float, withdrawn: bool = False, **values
) -> Record:
    """Build a revision row timestamped ``hour`` hours after 2025-03-01 00:00 UTC."""
    revised_at = datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hour)
    return {
        "revision_id": revision_id,
        "revised_at": revised_at,
        "withdrawn": withdrawn,
        **result(**values),
    }


def make_arrow_table(
    rows: Iterable[Record | tuple], schema: StructType | str
) -> pa.Table:
    """Convert rows to an Arrow table. Columns missing from a record are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(
    spark: SparkSession,
    rows: Iterable[Record | tuple],
    schema: StructType | str = RESULTS_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from rows."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet(
    path: Path, rows: Iterable[Record | tuple], schema: StructType
) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_item_taxonomy(spark: SparkSession, listings: Iterable[Record]) -> DataFrame:
    """Build the item taxonomy from listing rows."""
    return item_taxonomy(frame(spark, listings, TAXONOMY_SCHEMA))


def make_item_history(
    spark: SparkSession,
    rows: Sequence[Record],
    listings: Iterable[Record] | None = None,
    grouped: bool = False,
    spec: SurveySpec = DEFAULT_SPEC,
) -> ItemHistory:
    """Build the item history from result rows. Without ``listings``, all items belong to one subtheme."""
    taxonomy_df = make_item_taxonomy(
        spark, listings or [listing(item) for item in {row["item"] for row in rows}]
    )
    return (group_history if grouped else overall_history)(
        frame(spark, rows), taxonomy_df, spec
    )


def format_csv_line(values: Iterable[Any]) -> str:
    """Format values as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def format_csv_lines(
    rows: Iterable[Record], schema: StructType | Sequence[str] = RESULTS_SCHEMA
) -> list[str]:
    """Format a CSV header and records, using the published header name for each column that has one."""
    names = schema.names if isinstance(schema, StructType) else schema
    headers = {name: header for header, name in PUBLISHED_HEADERS.items()}
    return [
        format_csv_line(map(headers.get, names, names)),
        *(format_csv_line(map(row.get, names)) for row in rows),
    ]


def write_csv(path: Path, lines: Iterable[str], encoding: str = "utf-8") -> str:
    """Write lines to a file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode(encoding))
    return str(path)


def write_csv_publication(
    directory: Path, rows: Iterable[Record], listings: Iterable[Record]
) -> tuple[str, str]:
    """Write a results file and a taxonomy file, and return their paths."""
    results_path = write_csv(directory / "results.csv", format_csv_lines(rows))
    return results_path, write_csv(
        directory / "taxonomy.csv",
        format_csv_lines(listings, TAXONOMY_SCHEMA),
        "latin-1",
    )
