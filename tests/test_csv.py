"""Tests for the CSV readers. All malformed lines here are synthetic test data."""

from __future__ import annotations

import gzip
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.builders import format_csv_lines, frame, listing, result, write_csv
from tests.comparing import assert_same_rows, table_to_rows
from wavetally.schema import (
    CSV_FILES_SCHEMA,
    CSV_LINES_SCHEMA,
    RESULTS_SCHEMA,
    TAXONOMY_SCHEMA,
)
from wavetally.sources.headers import InvalidHeaderError
from wavetally.sources.inference import infer_column_types
from wavetally.sources.lines import read_numbered_lines
from wavetally.sources.results_csv import ANY_LAYOUT, STANDARD_LAYOUT, ResultsCsvReader
from wavetally.sources.taxonomy_csv import read_taxonomy_csv

HEADER, SOUND = format_csv_lines([result()])
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def make_result_line(**values):
    return format_csv_lines([result(**values)])[1]


MALFORMED_LINES = {
    "": "blank",
    "   ": "blank",
    "\t": "field_count",
    SOUND + ",": "field_count",
    SOUND[:-1]: "field_count",
    SOUND * 1000: "field_count",
    SOUND.replace("A", '"A'): "field_count",
    SOUND.replace("A", 'A"'): "field_count",
    HEADER: "bad_value",
    **{
        make_result_line(score100=bad_value): "bad_value"
        for bad_value in ("4O", "1.5", "2147483648", "-")
    },
    **{
        make_result_line(agree=bad_value): "bad_value"
        for bad_value in ("12f", "NaN", "Infinity", "0x1p3", "1e999", ".")
    },
}


def make_numbered_lines_df(spark, lines):
    return frame(
        spark,
        [(1, line_no, line) for line_no, line in enumerate(lines, 1)],
        CSV_LINES_SCHEMA,
    )


@pytest.fixture(
    params=[ANY_LAYOUT, STANDARD_LAYOUT],
    ids=["by header", "by position"],
    scope="module",
)
def csv(request):
    return request.param


def test_every_data_line_is_parsed_or_rejected_regardless_of_column_pruning(
    spark, tmp_path, csv
):
    path = write_csv(
        tmp_path / "results.csv", [HEADER, SOUND, *MALFORMED_LINES, SOUND], "utf-8-sig"
    )
    valid_df = csv.read(spark, path)
    assert valid_df.count() == 2
    assert table_to_rows(valid_df.select("item")) == [("A",), ("A",)]
    rejected_df = csv.rejected_lines(read_numbered_lines(spark, path)).select(
        "line_no", "line_text", "reason"
    )
    assert_same_rows(
        rejected_df,
        [(line_no, *case) for line_no, case in enumerate(MALFORMED_LINES.items(), 3)],
    )


def test_parses_signed_quoted_and_zero_padded_numbers(spark, csv):
    line = '"2019",A,07,+000,"", ,9999,-1,,,,.5,,,,,,,,5e-1,,'
    row = csv.read(spark, make_numbered_lines_df(spark, [HEADER, line])).first()
    assert row[:8] == (2019, "A", 7, 0, None, " ", 9999, -1)
    assert (row.agree, row.score5, row.footnote) == (0.5, 0.5, None)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(" ,\"\\'#;\taé\U0001f600", min_size=1, max_size=6),
        min_size=60,
        max_size=60,
    )
)
def test_results_lines_round_trip_arbitrary_text(spark, csv, texts):
    rows = [result(text, segment=text[::-1], footnote=text * 3) for text in texts]
    assert_same_rows(
        csv.read(spark, make_numbered_lines_df(spark, format_csv_lines(rows))).drop(
            "extras"
        ),
        frame(spark, rows),
    )


def test_results_encoding_is_configurable_and_mismatch_drops_no_rows(spark, tmp_path):
    path = write_csv(
        tmp_path / "results.csv", format_csv_lines([result(org_name="Café")]), "latin-1"
    )
    assert (
        ResultsCsvReader(encoding="ISO-8859-1").read(spark, path).first().org_name
        == "Café"
    )
    assert (
        ANY_LAYOUT.read(spark, path).first().org_name == "Caf\N{REPLACEMENT CHARACTER}"
    )


def test_reads_gzip_compressed_results(spark, tmp_path):
    (tmp_path / "results.csv.gz").write_bytes(
        gzip.compress("\n".join([HEADER, *[SOUND] * 50]).encode())
    )
    assert ANY_LAYOUT.read(spark, str(tmp_path)).count() == 50


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, set_conf):
    line_counts = {"a.csv": 900, "b.csv": 3}
    for name, n_lines in line_counts.items():
        write_csv(tmp_path / name, map(str, range(1, n_lines + 1)))
    set_conf("spark.sql.files.maxPartitionBytes", 300)
    lines = read_numbered_lines(spark, str(tmp_path)).selectExpr(
        "right(file_id, 5)", "line_no", "line_text"
    )
    assert_same_rows(
        lines,
        [
            (name, n, str(n))
            for name in line_counts
            for n in range(1, line_counts[name] + 1)
        ],
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(' ,"\\\r\na\x85\x96Ã©ÿ', min_size=1, max_size=6),
        min_size=60,
        max_size=60,
    ),
    st.sampled_from(["\n", "\r\n", "\r\n\n"]),
    st.sampled_from([b"", BYTE_ORDER_MARK]),
)
def test_taxonomy_file_round_trips_arbitrary_latin_1_text(
    spark, texts, line_ending, bom
):
    rows = [listing("A", item_text=text, subtheme=text[::-1]) for text in texts]
    content = bom + line_ending.join(format_csv_lines(rows, TAXONOMY_SCHEMA)).encode(
        "latin-1"
    )
    assert_same_rows(
        read_taxonomy_csv(spark, frame(spark, [(1, content)], CSV_FILES_SCHEMA)),
        frame(spark, rows, TAXONOMY_SCHEMA),
    )


@pytest.mark.parametrize(
    ("start", "ending"),
    [(BYTE_ORDER_MARK, "\r\n"), (b"\r\n \n", "\n"), (b"", "\r\n\r\n")],
)
def test_taxonomy_reader_handles_file_splits_inside_quoted_fields(
    spark, tmp_path, set_conf, start, ending
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(' ,"\r\n\na\x85é', k=rng.choice([1, 4, 300])))
        for _ in range(40)
    ]
    rows = [listing("A", item_text=text, subtheme=text[:3]) for text in texts]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_bytes(
            start
            + ending.join(format_csv_lines(rows, TAXONOMY_SCHEMA)).encode("latin-1")
        )
    set_conf("spark.sql.files.maxPartitionBytes", 250)
    assert_same_rows(
        read_taxonomy_csv(spark, str(tmp_path)), frame(spark, rows * 2, TAXONOMY_SCHEMA)
    )


def test_long_item_text_is_not_truncated(spark, tmp_path):
    item_text = 'a "b",\r\n' * 50_000
    path = write_csv(
        tmp_path / "taxonomy.csv",
        format_csv_lines([listing("A", item_text=item_text)], TAXONOMY_SCHEMA),
    )
    for source in (
        path,
        frame(spark, [(1, (tmp_path / "taxonomy.csv").read_bytes())], CSV_FILES_SCHEMA),
    ):
        assert read_taxonomy_csv(spark, source).first().item_text == item_text


@pytest.mark.parametrize(
    "record", ["2024,01,,B,w,1,t,1", "2024,01,,B,w,1,t,1,s,", "2024,01,,B,w,1.5,t,1,s"]
)
def test_malformed_taxonomy_record_raises_even_when_filtered_out(
    spark, tmp_path, record
):
    path = write_csv(
        tmp_path / "taxonomy.csv",
        [*format_csv_lines([listing("A")], TAXONOMY_SCHEMA), record],
    )
    with pytest.raises(SparkRuntimeException, match=r"record 3 of file .*taxonomy.csv"):
        read_taxonomy_csv(spark, path).where("org1 = '00'").count()


def test_inferred_type_must_match_99_percent_of_values(spark):
    lines = [
        "a,b,c,d,e,f",
        *["007,1,1,9223372036854775808,, 1"] * 98,
        "+1,1.5,x,1,,1",
        "x,2.5,x,1,,1",
        "short,line",
    ]
    expected_types = [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("d", "double"),
        ("e", "string"),
        ("f", "string"),
    ]
    expected_profile = [
        (n, *column, 0 if column[0] == "e" else 100)
        for n, column in enumerate(expected_types, 1)
    ]
    assert_same_rows(
        infer_column_types(make_numbered_lines_df(spark, lines)), expected_profile
    )


def test_first_line_is_skipped_even_if_it_is_a_valid_record(spark, tmp_path, set_conf):
    write_csv(tmp_path / "a.csv", [SOUND] * 30)
    write_csv(tmp_path / "b.csv", ["", SOUND])
    set_conf("spark.sql.files.maxPartitionBytes", 300)
    assert STANDARD_LAYOUT.read(spark, str(tmp_path)).count() == 29 + 1
    assert (
        STANDARD_LAYOUT.read(spark, make_numbered_lines_df(spark, [SOUND] * 30)).count()
        == 29
    )


def test_bare_carriage_return_is_not_a_line_separator(spark, tmp_path, csv):
    path = write_csv(
        tmp_path / "results.csv",
        format_csv_lines([result(org_name="a\rb", footnote="c\r")]),
    )
    assert table_to_rows(csv.read(spark, path).select("org_name", "footnote")) == [
        ("a\rb", "c\r")
    ]


def test_columns_are_mapped_per_file_header_and_unknown_columns_are_preserved(
    spark, tmp_path, set_conf
):
    row = result(
        score100=61,
        n_responses=400,
        footnote="f",
        **{"Dept. no": "007", "reason": " x", "unused": ""},
    )
    swapped_columns = [
        {"score100": "n_responses", "n_responses": "score100"}.get(name, name)
        for name in RESULTS_SCHEMA.names
    ]
    header, *lines = format_csv_lines(
        [row] * 20,
        ["reason", *reversed(RESULTS_SCHEMA.names[:-2]), "unused", "Dept. no"],
    )
    write_csv(tmp_path / "a.csv", format_csv_lines([row], swapped_columns))
    write_csv(
        tmp_path / "b.csv",
        [",".join(f'"{name}"' for name in header.lower().split(",")), *lines, SOUND],
    )
    set_conf("spark.sql.files.maxPartitionBytes", 400)
    actual_df = ANY_LAYOUT.read(spark, str(tmp_path)).select(
        "score100", "n_responses", "footnote", "extras"
    )
    assert_same_rows(
        actual_df,
        [(61, 400, "f", []), *[(61, 400, None, ["DEPT. NO=007", "REASON= x"])] * 20],
    )


@pytest.mark.parametrize(
    ("header", "problem"),
    [
        (HEADER.replace("ANSCOUNT", "N"), "lacks the required column ANSCOUNT"),
        (HEADER + ",Agree", "twice: AGREE"),
    ],
)
def test_invalid_header_error_reports_file_and_column(spark, tmp_path, header, problem):
    write_csv(tmp_path / "a.csv", [HEADER, SOUND])
    write_csv(tmp_path / "b.csv", [header])
    with pytest.raises(InvalidHeaderError, match=f"b.csv .*{problem}"):
        ANY_LAYOUT.read(spark, str(tmp_path))


def test_taxonomy_file_with_missing_column_raises(spark, tmp_path):
    path = write_csv(
        tmp_path / "taxonomy.csv",
        format_csv_lines([listing("A")], TAXONOMY_SCHEMA.names[:-1]),
    )
    with pytest.raises(InvalidHeaderError, match="SUBINDICATORENG"):
        read_taxonomy_csv(spark, path)


def test_taxonomy_file_with_unclosed_quote_raises(spark, tmp_path):
    header, record = format_csv_lines([listing("A")], TAXONOMY_SCHEMA)
    path = write_csv(
        tmp_path / "taxonomy.csv",
        [header, record.replace("Topic", '"Topic'), *[record] * 50],
    )
    with pytest.raises(SparkRuntimeException, match="ends inside a quoted field"):
        read_taxonomy_csv(spark, path).count()
