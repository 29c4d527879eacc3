"""Population-level reports by theme. With ``theme=None`` a report covers every theme."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.functions.ordering import nulls_last
from wavetally.functions.text import period_label
from wavetally.operators.shifts import find_most_shifted_items
from wavetally.operators.taxonomy import attach_subtheme_id, attach_theme
from wavetally.operators.trends import filter_latest_changes, rank_declines
from wavetally.schema import SHARE_LABELS
from wavetally.spec import DEFAULT_SPEC, SurveySpec

# Display headings for the columns of the significance report.
SIGNIFICANCE_HEADINGS = {
    "theme": "Theme",
    "item": "Question",
    "item_text": "Wording",
    "subtheme": "Subtheme",
    "chi2_rounded": "Chi-square",
    "p_value": "p-value",
    "significant": "Significant",
}


def select_theme(df: DataFrame, theme: str | None) -> DataFrame:
    """Filter to the given theme label, or to all rows with a non-null theme if ``theme`` is None."""
    return df.where(F.isnotnull("theme") if theme is None else F.col("theme") == theme)


def select_waves(df: DataFrame, waves: Sequence[int]) -> DataFrame:
    """Filter to the given waves. An empty list returns no rows."""
    return df.where(F.col("wave").isin(list(waves)))


def theme_trends(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each theme's score per wave as the mean of its subtheme means, weighting subthemes equally."""
    by_theme = attach_theme(scores, catalog).groupBy("wave", "theme_id", "theme")
    return by_theme.agg(F.avg("mean_score").alias("avg_score")).orderBy(
        nulls_last("theme_id", "wave", "theme")
    )


def subtheme_trends(
    scores: DataFrame,
    catalog: DataFrame,
    waves: Sequence[int],
    theme: str | None = None,
) -> DataFrame:
    """Return the score time series of each theme's subthemes over the given waves."""
    filtered = select_theme(attach_theme(select_waves(scores, waves), catalog), theme)
    series = filtered.select("theme", "wave", "subtheme", "subtheme_id", "mean_score")
    return series.orderBy(nulls_last("theme", "subtheme_id", "wave", "subtheme"))


def build_change_matrix(
    changes: DataFrame, catalog: DataFrame, theme: str | None = None
) -> DataFrame:
    """Return each theme's score changes by subtheme and period, for plotting as a heatmap."""
    period = period_label("wave_from", "wave_to").alias("period")
    theme_changes = attach_subtheme_id(select_theme(changes, theme), catalog)
    matrix = theme_changes.select(
        "theme", "subtheme", "wave_from", "wave_to", "delta", period, "subtheme_id"
    )
    return matrix.orderBy(nulls_last("theme", "subtheme_id", "wave_from", "subtheme"))


def find_largest_declines(
    changes: DataFrame,
    theme: str | None = None,
    top_n: int = 3,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return each theme's ``top_n`` subthemes with the worst change between the two most recent waves."""
    return rank_declines(
        select_theme(filter_latest_changes(changes, spec), theme),
        ["theme"],
        "subtheme",
        top_n,
    )


def get_endpoint_scores(
    scores: DataFrame,
    catalog: DataFrame,
    theme: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return each subtheme's scores in the first and latest waves, sorted by theme and ascending latest score."""
    return (
        select_theme(attach_theme(scores, catalog), theme)
        .groupBy("theme", "subtheme")
        .agg(
            F.expr(
                f"max(mean_score) FILTER (WHERE wave = {spec.waves[0]}) AS score_first"
            ),
            F.expr(
                f"max(mean_score) FILTER (WHERE wave = {spec.waves[-1]}) AS score_last"
            ),
        )
        .orderBy(nulls_last("theme", "score_last", "subtheme"))
    )


def attach_item_text(tests: DataFrame, analysis: DataFrame, wave: int) -> DataFrame:
    """Join each test to its item text in ``wave``, deduplicating first so repeated rows don't fan out the join."""
    return tests.join(
        select_waves(analysis, [wave]).select("item", "item_text").distinct(), "item"
    )


def build_significance_report(
    tests: DataFrame,
    analysis: DataFrame,
    theme: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return each theme's shift tests, significant or not, with item text and sorted by descending chi-square."""
    tests_with_text = attach_item_text(
        select_theme(tests, theme), analysis, spec.compared_waves[1]
    )
    chi2_rounded = F.bround("chi2", 1).alias("chi2_rounded")
    report = tests_with_text.select(
        "theme",
        "item",
        "item_text",
        "subtheme",
        "chi2",
        chi2_rounded,
        "p_value",
        "dof",
        "significant",
    )
    return report.orderBy("theme", F.desc("chi2"), "item")


def format_significance_report(report: DataFrame) -> DataFrame:
    """Select the significance report's display columns and rename them to their headings."""
    return report.select(
        [F.col(name).alias(heading) for name, heading in SIGNIFICANCE_HEADINGS.items()]
    )


def get_response_distribution(
    analysis: DataFrame,
    tests: DataFrame,
    theme: str | None = None,
    item: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the positive, neutral and negative shares in the compared waves.

    Covers ``item`` if given, otherwise each theme's most shifted item. A missing share keeps its row, with a
    null ``pct``.
    """
    filtered = select_waves(analysis, spec.compared_waves)
    if item is None:
        filtered = filtered.join(
            find_most_shifted_items(select_theme(tests, theme), ["theme"]),
            "item",
            "left_semi",
        )
    else:
        filtered = filtered.where(F.col("item") == item)
    shares = [F.col(name).alias(label) for name, label in SHARE_LABELS.items()]
    return filtered.unpivot(
        ["theme", "item", "item_text", "wave"], shares, "response", "pct"
    )
