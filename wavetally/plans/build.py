"""Pipeline that builds the ten stored tables from a publication's results and taxonomy."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.functions.text import format_thousands
from wavetally.operators import cleaning, taxonomy, trends
from wavetally.operators.correlations import item_correlations
from wavetally.operators.panel import build_analysis_history
from wavetally.operators.shifts import shift_tests
from wavetally.plans import lineage
from wavetally.plans.raw_table import (
    RAW_TABLE,
    RAW_PARTITIONS,
    count_waves,
    with_partition_column,
    read_level,
)
from wavetally.schema import ITEM_CORRELATIONS_SCHEMA, SHIFT_TESTS_SCHEMA
from wavetally.session import materialize, memoize, run_concurrently
from wavetally.sources.results_csv import ANY_LAYOUT, ResultsCsvReader
from wavetally.sources.store import MissingTableError, TableStore
from wavetally.sources.taxonomy_csv import read_taxonomy_csv
from wavetally.spec import DEFAULT_SPEC, SurveySpec

TABLES = {
    "raw": "Every published row, as it was loaded",
    "item_taxonomy": "Each item's wording, theme and subtheme",
    "subtheme_catalog": "The themes and their subthemes",
    "overall_results": "Cleaned results of the whole population",
    "segment_results": "Cleaned results of each staff segment",
    "analysis_results": "Whole-population results with wording and themes",
    "subtheme_scores": "Mean score of each subtheme's comparable items per wave",
    "wave_changes": "Each subtheme's change from one wave to the next",
    "item_correlations": "Correlations between comparable items across waves",
    "shift_tests": "Tests for a shift in each comparable item's answers",
}
CORE_TABLES = (
    "raw",
    "item_taxonomy",
    "subtheme_catalog",
    "overall_results",
    "analysis_results",
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Publication:
    """Lazy loaders for a build's two sources. Each source is read only if a table needs it."""

    results: Callable[[], DataFrame]
    taxonomy: Callable[[], DataFrame]


@dataclass(frozen=True)
class _BuildStep:
    table: str
    make: Callable[[], DataFrame]
    inputs: tuple[str, ...] = ()


def build_tables(
    spark: SparkSession,
    results_source: str | DataFrame,
    taxonomy_source: str | DataFrame,
    output: str | TableStore,
    tables: Collection[str] = TABLES,
    rebuild: bool = False,
    csv: ResultsCsvReader = ANY_LAYOUT,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build ``tables`` in ``output`` from the two CSV sources and return the summary from ``summarize_tables``.

    Up-to-date tables are reused unless ``rebuild`` is set, so rerunning resumes an interrupted build. By default,
    each file's columns are resolved from its own header.
    """
    store = output if isinstance(output, TableStore) else TableStore(spark, output)
    run_build(
        store,
        create_csv_publication(spark, results_source, taxonomy_source, csv),
        tables,
        rebuild,
        spec,
    )
    return summarize_tables(store, tables)


def create_csv_publication(
    spark: SparkSession,
    results_source: str | DataFrame,
    taxonomy_source: str | DataFrame,
    csv: ResultsCsvReader = ANY_LAYOUT,
) -> Publication:
    """Create a publication backed by CSV files. Results are parsed permissively and the taxonomy strictly."""
    return Publication(
        partial(csv.read, spark, results_source),
        partial(read_taxonomy_csv, spark, taxonomy_source, by_header=csv.by_header),
    )


def run_build(
    store: TableStore,
    publication: Publication | None,
    tables: Collection[str] = TABLES,
    rebuild: bool = False,
    spec: SurveySpec = DEFAULT_SPEC,
) -> dict[str, str]:
    """Update ``tables`` in dependency order and return each table's status, ``built`` or ``reused``.

    A build that replaces any stored table commits atomically, leaving the existing tables intact on failure. A build
    that only adds tables commits each one as it finishes. Without a ``publication``, only derived tables can be built.
    """
    if unknown_tables := set(tables) - set(TABLES):
        raise ValueError(f"Unknown tables: {', '.join(sorted(unknown_tables))}")
    tables_to_build = _find_tables_to_build(
        store, _plan_stages(store, publication, spec), tables, rebuild, spec
    )
    with (
        store.replacing()
        if tables_to_build & store.receipts().keys()
        else nullcontext(store)
    ) as target_store:
        for stage in _plan_stages(target_store, publication, spec):
            steps = [step for step in stage if step.table in tables_to_build]
            run_concurrently(
                store.spark,
                [partial(_store_table, target_store, step, spec) for step in steps],
            )
    return {name: "built" if name in tables_to_build else "reused" for name in tables}


def _plan_stages(
    store: TableStore, publication: Publication | None, spec: SurveySpec
) -> list[list[_BuildStep]]:
    """Return the build steps grouped into stages. Steps within a stage are independent and run concurrently."""

    def require_publication() -> Publication:
        if publication is None:
            raise ValueError(
                "The raw and taxonomy tables can only be built from a publication"
            )
        return publication

    def build_overall_results() -> DataFrame:
        return cleaning.overall_results(
            read_level(store, "overall"), spec, count_waves(store)
        )

    def build_analysis_results() -> DataFrame:
        return taxonomy.attach_taxonomy(
            store.read("overall_results"), store.read("item_taxonomy")
        )

    get_central_rows = memoize(
        lambda: materialize(
            taxonomy.filter_central_rows(require_publication().taxonomy())
        )
    )
    get_history = memoize(
        lambda: build_analysis_history(
            store.read("analysis_results"), spec
        ).materialized()
    )
    history_inputs = ("analysis_results",)
    return [
        [
            _BuildStep(
                RAW_TABLE,
                lambda: with_partition_column(require_publication().results()),
            ),
            _BuildStep(
                "item_taxonomy", lambda: taxonomy.item_taxonomy(get_central_rows())
            ),
            _BuildStep(
                "subtheme_catalog",
                lambda: taxonomy.build_subtheme_catalog(get_central_rows()),
            ),
        ],
        [
            _BuildStep("overall_results", build_overall_results, (RAW_TABLE,)),
            _BuildStep(
                "segment_results",
                lambda: cleaning.segment_results(read_level(store, "segment"), spec),
                (RAW_TABLE,),
            ),
        ],
        [
            _BuildStep(
                "analysis_results",
                build_analysis_results,
                ("overall_results", "item_taxonomy"),
            )
        ],
        [
            _BuildStep(
                "subtheme_scores",
                lambda: trends.subtheme_scores(get_history()),
                history_inputs,
            ),
            _BuildStep(
                "item_correlations",
                lambda: item_correlations(get_history()).to(ITEM_CORRELATIONS_SCHEMA),
                history_inputs,
            ),
            _BuildStep(
                "shift_tests",
                lambda: shift_tests(get_history()).to(SHIFT_TESTS_SCHEMA),
                history_inputs,
            ),
        ],
        [
            _BuildStep(
                "wave_changes",
                lambda: trends.wave_changes(store.read("subtheme_scores"), spec),
                ("subtheme_scores",),
            )
        ],
    ]


def _find_tables_to_build(
    store: TableStore,
    stages: list[list[_BuildStep]],
    tables: Collection[str],
    rebuild: bool,
    spec: SurveySpec,
) -> set[str]:
    """Return the requested tables that are missing or stale, or will become stale once their inputs are rebuilt."""
    available_tables = lineage.find_current_tables(store)
    tables_to_build = set()
    for step in chain.from_iterable(stages):
        if any(
            name in tables_to_build or name not in available_tables
            for name in step.inputs
        ):
            available_tables.discard(step.table)
        if step.table in tables and (
            rebuild or not _is_reusable(store, step, available_tables, spec)
        ):
            if missing_inputs := set(step.inputs) - available_tables:
                raise MissingTableError(
                    f"Build these first in {store.folder}: {', '.join(sorted(missing_inputs))}"
                )
            tables_to_build.add(step.table)
            available_tables.add(step.table)
    return tables_to_build


def _is_reusable(
    store: TableStore, step: _BuildStep, current_tables: set[str], spec: SurveySpec
) -> bool:
    if step.table not in current_tables:
        return False
    return not step.inputs or get_build_spec(store, step.table) == spec


def _store_table(store: TableStore, step: _BuildStep, spec: SurveySpec) -> None:
    metadata = {
        "inputs": lineage.get_input_versions(store, step.inputs),
        "spec": asdict(spec),
    }
    store.write(
        step.table,
        step.make(),
        RAW_PARTITIONS if step.table == RAW_TABLE else (),
        metadata,
    )
    logger.info("Stored %s", store.path(step.table))


def get_build_spec(
    store: TableStore, table: str = "overall_results"
) -> SurveySpec | None:
    """Return the spec a table was built with, or ``None`` if no build has written it."""
    commit = store.receipt(table)
    return (
        SurveySpec.from_json(commit.notes["spec"])
        if commit and "spec" in commit.notes
        else None
    )


def summarize_tables(store: TableStore, tables: Collection[str] = TABLES) -> DataFrame:
    """Return each table's row count (numeric and formatted) and description. Missing tables have a null count."""
    description = F.map_from_arrays(F.lit(list(TABLES)), F.lit(list(TABLES.values())))[
        F.col("table_name")
    ]
    counts_df = store.pinned().row_counts(list(tables))
    return counts_df.withColumns(
        {"rows_text": format_thousands("n_rows"), "description": description}
    )
