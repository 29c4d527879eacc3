"""Generate short text summaries for leadership, limited to statements the data supports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.ordering import first_by, round_for_comparison
from wavetally.functions.text import format_one_decimal
from wavetally.operators.reports import (
    get_endpoint_scores,
    find_largest_declines,
    select_theme,
)
from wavetally.operators.trends import filter_latest_changes
from wavetally.spec import DEFAULT_SPEC, SurveySpec

UNNAMED_SUBTHEME = "an unnamed subtheme"

GUIDANCE_COLUMNS = (
    "change_points",
    "n_respondents",
    "n_tested",
    "n_significant",
    "guidance",
)
_SCORE_GUIDANCE = (
    "A score puts the average answer on a scale from 0 to 100: 100 if everyone gives the most favourable answer, "
    "50 if answers are neutral on balance, and 0 if everyone gives the least favourable one."
)
_SIGNIFICANCE_GUIDANCE = "With many respondents even small shifts are significant, so the size of a change matters more than its p-value."


def theme_narrative(
    changes: DataFrame,
    scores: DataFrame,
    catalog: DataFrame,
    theme: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return each theme's least favourable change, lowest score, bullet list of worst changes and text summary."""
    steepest = (
        select_theme(filter_latest_changes(changes, spec), theme)
        .groupBy("theme")
        .agg(_min_subtheme_by("delta", "subtheme").alias("steepest"), _all_declined())
    )
    lowest = (
        get_endpoint_scores(scores, catalog, theme, spec)
        .groupBy("theme")
        .agg(_min_subtheme_by("score_last", "subtheme").alias("lowest"))
    )
    line = F.format_string(
        "- %s: %s points",
        _subtheme_or_default("subtheme"),
        format_one_decimal("delta", signed=True),
    )
    ranked_lines = F.sort_array(F.collect_list(F.struct("rank", line.alias("line"))))
    bullets = (
        find_largest_declines(changes, theme, spec=spec)
        .groupBy("theme")
        .agg(F.array_join(ranked_lines["line"], "\n").alias("bullets"))
    )
    summary = _format_summary(
        F.col("theme"),
        _subtheme_or_default("steepest.subtheme"),
        _subtheme_or_default("lowest.subtheme"),
        spec,
    )
    return (
        steepest.join(bullets, "theme")
        .join(lowest, "theme", "left")
        .select("theme", *_finding_columns("subtheme"), "bullets", summary)
    )


def with_reading_guidance(
    narrative: DataFrame,
    analysis: DataFrame,
    tests: DataFrame,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Add ``guidance`` on interpreting each summary, and the metrics it cites, to the output of ``theme_narrative``."""
    (previous_wave, latest_wave), (baseline_wave, comparison_wave) = (
        spec.latest_pair,
        spec.compared_waves,
    )
    metric_inputs = (
        analysis.where(F.col("wave") == latest_wave)
        .select("theme", "n_responses")
        .unionByName(tests.select("theme", "significant"), allowMissingColumns=True)
    )
    theme_metrics = metric_inputs.groupBy("theme").agg(
        F.max("n_responses").alias("n_respondents"),
        F.count("significant").alias("n_tested"),
        F.count_if("significant").alias("n_significant"),
    )
    delta = round_for_comparison("steepest_delta")
    direction = (
        F.when(delta < 0, "a decline").when(delta > 0, "a rise").otherwise("a change")
    )
    change_sentence = F.format_string(
        f"The least favourable movement of a subtheme from {previous_wave} to {latest_wave} was %s of %s points.",
        direction,
        format_one_decimal("change_points"),
    )
    guidance = F.concat_ws(
        " ",
        F.lit(_SCORE_GUIDANCE),
        F.when(F.isnotnull("change_points"), change_sentence),
        F.format_string(
            f"%d of %d tested questions shifted significantly from {baseline_wave} to {comparison_wave}.",
            "n_significant",
            "n_tested",
        ),
        F.concat(
            F.lit(f"In {latest_wave} a question had up to "),
            "n_respondents",
            F.lit(" respondents."),
        ),
        F.lit(_SIGNIFICANCE_GUIDANCE),
    )
    return (
        narrative.join(theme_metrics, "theme", "left")
        .fillna(0, ["n_tested", "n_significant"])
        .withColumn("change_points", F.abs("steepest_delta"))
        .withColumn("guidance", guidance)
        .select(*narrative.columns, *GUIDANCE_COLUMNS)
    )


def build_agency_briefings(
    changes: DataFrame, catalog: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return findings and a summary per agency and theme, given the agency rows of ``compute_group_wave_changes``."""
    findings = (
        filter_latest_changes(changes, spec)
        .groupBy("org1", "theme_id")
        .agg(
            _min_subtheme_by("delta", "subtheme_id").alias("steepest"),
            _min_subtheme_by("score_to", "subtheme_id").alias("lowest"),
            _all_declined(),
        )
    )
    findings = _with_label(findings, "theme_id", catalog, "theme", "theme_name")
    findings = _with_label(
        findings, "steepest.subtheme", catalog, "subtheme", "steepest_name"
    )
    findings = _with_label(
        findings, "lowest.subtheme", catalog, "subtheme", "lowest_name"
    )
    subject = F.format_string("%s in agency %d", "theme_name", "org1")
    summary = _format_summary(
        subject, F.col("steepest_name"), F.col("lowest_name"), spec
    )
    return findings.select(
        "org1", "theme_id", *_finding_columns("subtheme_id"), summary
    )


def _with_label(
    df: DataFrame, id_col: str, catalog: DataFrame, label_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the catalog label for the theme or subtheme id in ``id_col``, falling back to the id."""
    labels = catalog.groupBy(F.col(f"{label_col}_id").alias("_id")).agg(
        F.max(label_col).alias(output_col)
    )
    labelled = df.join(labels, F.col(id_col) == F.col("_id"), "left").drop("_id")
    return labelled.withColumn(
        output_col, F.coalesce(output_col, F.format_string(f"{label_col} %d", id_col))
    )


def _min_subtheme_by(metric_col: str, subtheme_col: str) -> Column:
    return first_by(
        [round_for_comparison(metric_col), subtheme_col],
        F.col(subtheme_col).alias("subtheme"),
        F.col(metric_col).alias("figure"),
    )


def _all_declined() -> Column:
    return F.bool_and(
        F.coalesce(round_for_comparison("delta") < 0, F.lit(False))
    ).alias("all_declined")


def _subtheme_or_default(subtheme_col: str) -> Column:
    return F.coalesce(subtheme_col, F.lit(UNNAMED_SUBTHEME))


def _finding_columns(suffix: str) -> list[Column]:
    return [
        F.col("steepest.subtheme").alias(f"steepest_{suffix}"),
        F.col("steepest.figure").alias("steepest_delta"),
        F.col("lowest.subtheme").alias(f"lowest_{suffix}"),
        F.col("lowest.figure").alias("lowest_score"),
        F.col("all_declined"),
    ]


def _format_summary(
    subject: Column, steepest_label: Column, lowest_label: Column, spec: SurveySpec
) -> Column:
    previous_wave, latest_wave = spec.latest_pair
    lowest_sentence = F.format_string(
        "The lowest score is now in %s (%s out of 100).",
        lowest_label,
        format_one_decimal("lowest.figure"),
    )
    return F.concat_ws(
        " ",
        F.format_string(f"%s, {previous_wave} to {latest_wave}.", subject),
        F.when(F.col("all_declined"), "Every subtheme declined."),
        F.when(
            round_for_comparison("steepest.figure") < 0, "The steepest drop"
        ).otherwise("The weakest change"),
        F.format_string(
            "was in %s (%s points).",
            steepest_label,
            format_one_decimal("steepest.figure", signed=True),
        ),
        F.when(F.isnotnull("lowest"), lowest_sentence),
        F.lit(
            "Higher scores mean more favourable answers, and the size of a change matters more than its p-value."
        ),
    ).alias("summary")
