"""Permissive reader for results CSV files, with reporting of rejected lines.

A *source* is either a path to the files or a DataFrame of their lines (``file_id, line_no, line_text``).
Records never span lines, so even a single large file is read in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from wavetally.schema import RESULTS_SCHEMA
from wavetally.session import ensure_parallelism
from wavetally.sources.csv_records import parse_records
from wavetally.sources.headers import parse_by_header
from wavetally.sources.lines import get_first_lines, add_line_numbers, scan_lines


@dataclass(frozen=True)
class ResultsCsvReader:
    """Configurable reader for results CSV files. The first line of a file never produces a row.

    Attributes:
        by_header: Map each file's fields to columns by header name, and keep unknown fields in ``extras``. If false,
            the fields must match ``schema`` exactly and in order, and the first line is ignored.
        encoding: The file encoding, ``UTF-8`` or ``ISO-8859-1``.
        schema: The expected columns and their types.
    """

    by_header: bool = True
    encoding: str = "UTF-8"
    schema: StructType = field(default_factory=lambda: RESULTS_SCHEMA)

    def read(self, spark: SparkSession, source: str | DataFrame) -> DataFrame:
        """Return the valid records of a source, skipping malformed lines."""
        if isinstance(source, DataFrame):
            return filter_valid_records(self._parse_numbered(source))
        return filter_valid_records(
            self.parse_scan(scan_lines(spark.read, source, self.encoding))
        )

    def rejected_lines(self, lines: DataFrame) -> DataFrame:
        """Return the numbered lines that ``read`` skips, with their rejection reasons. Headers are excluded."""
        rejected = self._parse_numbered(lines).where("reason IS NOT NULL")
        return rejected.select("file_id", "line_no", "reason", "line_text")

    def parse_scan(self, lines: DataFrame) -> DataFrame:
        """Add ``reason`` and ``record`` columns to the ``scan_lines`` output for whole files.

        The first line of each file always gets a rejection reason. Numbering lines requires materializing them, so it
        is done only if a first line could parse as a record. A line with text in a numeric field never can.
        """
        headers = get_first_lines(lines)
        is_header = F.col("line_text").rlike('^"?[A-Za-z]') & isinstance(
            self.schema[0].dataType, IntegralType
        )
        if not self.by_header and headers.where(~is_header).count():
            lines = add_line_numbers(lines).selectExpr(
                "file_id", "if(line_no = 1, '', line_text) AS line_text"
            )
        return self._parse(lines, headers)

    def _parse_numbered(self, lines: DataFrame) -> DataFrame:
        return self._parse(lines.where("line_no <> 1"), lines.where("line_no = 1"))

    def _parse(self, lines: DataFrame, headers: DataFrame) -> DataFrame:
        if self.by_header:
            return parse_by_header(ensure_parallelism(lines), headers, self.schema)
        return parse_records(ensure_parallelism(lines), self.schema)


ANY_LAYOUT = ResultsCsvReader()
STANDARD_LAYOUT = ResultsCsvReader(by_header=False)


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records that parsed without errors."""
    return parsed.where("reason IS NULL").select("record.*")
