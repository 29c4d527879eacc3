"""Command-line interface for building and inspecting tables, exporting reports, and running queries and streams."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from wavetally.plans import build, exploration, loading
from wavetally.queries.catalog import discover_queries, get_query_description
from wavetally.schema import GROUP_KEYS
from wavetally.session import get_session
from wavetally.sources.lines import read_numbered_lines
from wavetally.sources.publication import write_publication
from wavetally.sources.results_csv import ResultsCsvReader
from wavetally.sources.store import MissingTableError, TableStatus, TableStore
from wavetally.spec import DEFAULT_SPEC, SurveySpec
from wavetally.streaming.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{get_query_description(query)}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("wavetally").setLevel(logging.INFO)
    try:
        spark = get_session(options.master)
        options.run(spark, options, _resolve_spec(spark, options))
    except (MissingTableError, ValueError) as error:
        print(f"wavetally: {error}", file=sys.stderr)
        return 1
    return 0


def _resolve_spec(spark: SparkSession, options: Namespace) -> SurveySpec:
    """Apply command-line overrides to the spec the tables were built with, or to the default spec."""
    stored_spec = (
        build.get_build_spec(TableStore(spark, options.tables))
        if "tables" in options
        else None
    )
    overrides = {
        field.name: value
        for field in fields(SurveySpec)
        if (value := vars(options).get(field.name)) is not None
    }
    return replace(stored_spec or DEFAULT_SPEC, **overrides)


def _run_build(spark: SparkSession, options: Namespace, spec: SurveySpec) -> None:
    """Build the stored tables from a publication's CSV files, reusing those that are current."""
    tables = build.CORE_TABLES if options.core else build.TABLES
    source_paths = options.results, options.taxonomy
    _show_frame(
        build.build_tables(
            spark,
            *source_paths,
            options.tables,
            tables,
            options.rebuild,
            _make_csv_format(options),
            spec,
        ),
        options,
    )


def _run_convert(spark: SparkSession, options: Namespace, _spec: SurveySpec) -> None:
    """Turn a publication's CSV files into a data folder for the ready-made queries."""
    publication = build.create_csv_publication(
        spark, options.results, options.taxonomy, _make_csv_format(options)
    )
    write_publication(
        publication.results().sortWithinPartitions("wave", *GROUP_KEYS),
        publication.taxonomy(),
        options.data,
    )


def _run_load_wave(spark: SparkSession, options: Namespace, spec: SurveySpec) -> None:
    """Add or replace one wave of the raw table, and refresh the tables that depend on it."""
    store = TableStore(spark, options.tables)
    spec = replace(spec, waves=tuple(sorted({*spec.waves, options.wave})))
    results = _make_csv_format(options).read(spark, options.results)
    if results.where(results.wave == options.wave).isEmpty():
        raise ValueError(
            f"{options.results} has no sound record of wave {options.wave}"
        )
    loading.load_wave(store, results, options.wave, spec)
    build.run_build(
        store, None, [name for name in build.TABLES if store.receipt(name)], spec=spec
    )
    _show_frame(loading.summarize_waves(store).orderBy("wave"), options)


def _run_rejects(spark: SparkSession, options: Namespace, _spec: SurveySpec) -> None:
    """Store and show the lines of results CSV files that a build skips."""
    lines = read_numbered_lines(spark, options.results, options.encoding)
    rejected_lines = _make_csv_format(options).rejected_lines(lines)
    _show_frame(
        TableStore(spark, options.tables).keep("rejected_lines", rejected_lines),
        options,
    )


def _run_status(spark: SparkSession, options: Namespace, _spec: SurveySpec) -> None:
    """Show the size of every table, a sample of the analysis table, and the folders of replaced tables."""
    store = TableStore(spark, options.tables)
    _show_frame(build.summarize_tables(store), options)
    status = store.status("analysis_results")
    print(f"The analysis table is {status.value}.")
    if status is TableStatus.FILLED:
        _show_frame(exploration.sample_rows(store), options)
    for folder in store.superseded_folders():
        print(f"No longer in use: {folder}")


def _run_reports(spark: SparkSession, options: Namespace, _spec: SurveySpec) -> None:
    """Write every report from the stored tables."""
    report_sizes = exploration.export_reports(
        spark, options.tables, options.output, options.theme, options.show_waves
    )
    _show_frame(report_sizes.orderBy("report", "theme"), options)


def _run_sql(spark: SparkSession, options: Namespace, _spec: SurveySpec) -> None:
    """Run a Spark SQL statement over a folder of tables or reports."""
    TableStore(spark, options.tables).create_views()
    _show_frame(spark.sql(options.statement), options)


def _run_query(spark: SparkSession, options: Namespace, spec: SurveySpec) -> None:
    """Run a ready-made query over a data folder."""
    query = discover_queries()[options.name]
    query_params = inspect.signature(query).parameters
    filter_options = {
        "theme": options.theme,
        "item": options.item,
        "waves": options.show_waves,
    }
    filters = {
        name: value for name, value in filter_options.items() if value is not None
    }
    if unsupported_filters := filters.keys() - query_params.keys():
        raise ValueError(
            f"{options.name} can't be narrowed by {', '.join(sorted(unsupported_filters))}"
        )
    settings = {
        name: value
        for name, value in (("spec", spec), ("output_dir", options.output))
        if name in query_params
    }
    result = query(spark, options.data, **filters, **settings)
    _show_frame(
        (
            TableStore(spark, options.output).keep("result", result)
            if options.output
            else result
        ),
        options,
    )


def _run_stream(spark: SparkSession, options: Namespace, spec: SurveySpec) -> None:
    """Keep a stored table current with the files that arrive in a folder."""
    JOBS[options.job](
        TableStore(spark, options.tables), options.inbox, options.interval, spec
    ).awaitTermination()


def _make_csv_format(options: Namespace) -> ResultsCsvReader:
    return ResultsCsvReader(not options.by_position, options.encoding)


def _show_frame(df: DataFrame, options: Namespace) -> None:
    df.show(options.rows, truncate=options.width)


def _parse_years(text: str) -> tuple[int, ...]:
    return tuple(map(int, _parse_codes(text)))


def _parse_codes(text: str) -> tuple[str, ...]:
    return tuple(filter(None, text.split(",")))


_OPTIONS = {
    "--master": {"help": "the Spark master, unless spark-submit sets it"},
    "--rows": {"type": int, "default": 60, "help": "how many rows to show"},
    "--width": {
        "type": int,
        "default": 80,
        "help": "how many characters of a value to show; 0 for all",
    },
    "--results": {"required": True, "help": "a results CSV file, folder or glob"},
    "--encoding": {
        "default": ResultsCsvReader.encoding,
        "help": "of the results: UTF-8 or ISO-8859-1",
    },
    "--by-position": {
        "action": "store_true",
        "help": "ignore the headers, and expect the standard layout",
    },
    "--taxonomy": {"required": True, "help": "a taxonomy CSV file, folder or glob"},
    "--tables": {"required": True, "help": "the folder of stored tables"},
    "--data": {"required": True, "help": "the data folder"},
    "--core": {"action": "store_true", "help": "build only the five core tables"},
    "--rebuild": {
        "action": "store_true",
        "help": "replace the tables even if they are current",
    },
    "--theme": {"help": "the label of the one theme to report on"},
    "--item": {"help": "the code of the question to drill into"},
    "--show-waves": {"type": _parse_years, "help": "the years to show in score series"},
    "--inbox": {"required": True, "help": "the folder that files arrive in"},
    "--interval": {"help": 'keep running, with a batch every "5 minutes", say'},
    "--waves": {"type": _parse_years, "help": "the years to analyse, comma-separated"},
    "--compared": {
        "type": _parse_years,
        "help": "the two years that shift tests compare",
    },
    "--missing-code": {"type": int, "help": "the number that marks a withheld value"},
    "--excluded-prefixes": {
        "type": _parse_codes,
        "help": "how the codes of items to leave out begin",
    },
    "--alpha": {"type": float, "help": "the significance level"},
}
_RESULT_FILE_OPTIONS = ("--results", "--encoding", "--by-position")
_SPEC_OPTIONS = (
    "--waves",
    "--compared",
    "--missing-code",
    "--excluded-prefixes",
    "--alpha",
)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wavetally",
        description="Analyse the published results of a recurring survey.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], *options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--master", "--rows", "--width"):
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command(
        "build",
        _run_build,
        *_RESULT_FILE_OPTIONS,
        "--taxonomy",
        "--tables",
        "--core",
        "--rebuild",
        *_SPEC_OPTIONS,
    )
    add_command(
        "load-wave", _run_load_wave, *_RESULT_FILE_OPTIONS, "--tables", *_SPEC_OPTIONS
    ).add_argument("wave", type=int)
    add_command("rejects", _run_rejects, *_RESULT_FILE_OPTIONS, "--tables")
    add_command("status", _run_status, "--tables")
    reports_parser = add_command(
        "reports", _run_reports, "--tables", "--theme", "--show-waves"
    )
    reports_parser.add_argument(
        "--output", required=True, help="the folder for the reports"
    )
    add_command("sql", _run_sql, "--tables").add_argument("statement")
    add_command("convert", _run_convert, *_RESULT_FILE_OPTIONS, "--taxonomy", "--data")
    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = add_command(
        "query",
        _run_query,
        "--data",
        "--theme",
        "--item",
        "--show-waves",
        *_SPEC_OPTIONS,
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see `wavetally list`"
    )
    query_parser.add_argument(
        "--output", help="a folder for the table `result` and any that the query stores"
    )
    add_command(
        "stream", _run_stream, "--inbox", "--tables", "--interval", *_SPEC_OPTIONS
    ).add_argument("job", choices=JOBS)
    return parser
