"""Provisional scores and score changes, computed while a publication's results are still arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavetally.functions.levels import is_at_level
from wavetally.functions.measures import is_present
from wavetally.functions.waves import consecutive_changes, mean_per_wave
from wavetally.operators.taxonomy import attach_taxonomy, get_item_subthemes
from wavetally.schema import GROUP_KEYS
from wavetally.sources.store import TableStore
from wavetally.sources.versioned import TotalsTable
from wavetally.spec import DEFAULT_SPEC, SurveySpec
from wavetally.streaming.runner import StreamingAggregateTable, create_stream_writer

ITEM_CHANGES_TABLE = StreamingAggregateTable(
    "item_changes", ("org1", "item", "wave_from")
)
SCORE_TOTALS_TABLE = "score_totals"

_SCORE_KEYS = (*GROUP_KEYS, "wave", "subtheme_id")


def start_subtheme_scores_stream(
    results: DataFrame,
    items: DataFrame,
    store: TableStore,
    interval: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> StreamingQuery:
    """Start a query that adds each batch of results to the running totals read by ``read_provisional_scores``.

    There are almost half as many scores as result rows, too many for a state store. Because sums are additive,
    the stored table is the only state, and it records the last batch ID to make replays idempotent.
    """
    totals = TotalsTable(store, SCORE_TOTALS_TABLE, _SCORE_KEYS)
    weight = F.when(
        is_present("n_responses", spec) & (F.col("n_responses") > 0),
        F.expr("double(n_responses)"),
    )
    enriched = attach_taxonomy(
        results.where(is_present("score100", spec)), get_item_subthemes(items)
    )

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(*_SCORE_KEYS).agg(
            F.expr("count(*) AS n_scores"),
            F.expr("sum(score100) AS score_sum"),
            F.expr("sum(weight) AS weight_sum"),
            F.expr("sum(weight * score100) AS weighted_sum"),
        )
        totals.add(sums, batch_id)

    scores = enriched.select(*_SCORE_KEYS, "score100", weight.alias("weight"))
    return (
        create_stream_writer(scores, store, SCORE_TOTALS_TABLE, interval)
        .foreachBatch(update_totals)
        .start()
    )


def read_provisional_scores(store: TableStore) -> DataFrame:
    """Return each group's unweighted and respondent-weighted subtheme scores as of the last completed batch.

    No panel filter is applied, because panel membership isn't known until all waves have arrived.
    """
    mean_exprs = (
        "score_sum / n_scores AS mean_score",
        "weighted_sum / weight_sum AS weighted_score",
    )
    return (
        TotalsTable(store, SCORE_TOTALS_TABLE, _SCORE_KEYS)
        .read()
        .selectExpr(*_SCORE_KEYS, "n_scores", *mean_exprs)
    )


def compute_item_changes(
    results: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute each agency's score change per item between consecutive waves, once both waves have a score.

    Aggregating keeps only a sum and a count per wave in state, whereas a stream self-join would keep every row.
    """
    scored = results.where(is_at_level("agency") & is_present("score100", spec))
    pivoted = scored.groupBy("org1", "item").agg(*mean_per_wave("score100", spec))
    return pivoted.select("org1", "item", consecutive_changes(spec)).where(
        "delta IS NOT NULL"
    )
