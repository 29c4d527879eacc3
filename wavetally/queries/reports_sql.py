"""DuckDB SQL equivalents of the queries in ``wavetally.queries.reports``, using the default settings."""

from wavetally.queries.tables_sql import (
    ANALYSIS_RESULTS_SQL,
    SHIFT_TESTS_SQL,
    SUBTHEME_CATALOG_SQL,
    SUBTHEME_SCORES_SQL,
    WAVE_CHANGES_SQL,
)

RESPONSE_ROWS = """
    unnest(['Positive', 'Neutral', 'Negative']) AS response,
    nullif(unnest([pct_positive, pct_neutral, pct_negative]), 9999) AS pct"""

_SCORES_WITH_CATALOG = f"({SUBTHEME_SCORES_SQL}) scores JOIN ({SUBTHEME_CATALOG_SQL}) themes USING (subtheme_id)"

LIST_THEMES_SQL = f"""
SELECT theme, theme_id, row_number() OVER (ORDER BY theme_id, theme) = 1 AS is_default
FROM (SELECT DISTINCT theme, theme_id FROM ({SUBTHEME_CATALOG_SQL}))
ORDER BY theme_id, theme
"""

THEME_TRENDS_SQL = f"""
SELECT wave, themes.theme_id, themes.theme, avg(mean_score) AS avg_score
FROM {_SCORES_WITH_CATALOG}
GROUP BY ALL
ORDER BY themes.theme_id, wave, themes.theme
"""

SUBTHEME_TRENDS_SQL = f"""
SELECT themes.theme, wave, scores.subtheme, subtheme_id, mean_score
FROM {_SCORES_WITH_CATALOG}
WHERE themes.theme IS NOT NULL AND wave IN (2019, 2020, 2022, 2024)
ORDER BY themes.theme, subtheme_id, wave, scores.subtheme
"""

CHANGE_MATRIX_SQL = f"""
SELECT theme, subtheme, wave_from, wave_to, delta, wave_from || '→' || wave_to AS period, subtheme_id
FROM ({WAVE_CHANGES_SQL}) JOIN ({SUBTHEME_CATALOG_SQL}) USING (theme, subtheme)
ORDER BY theme, subtheme_id, wave_from, subtheme
"""

LARGEST_DECLINES_SQL = f"""
SELECT theme, (row_number() OVER (PARTITION BY theme ORDER BY round(delta, 6), subtheme))::int AS rank,
    subtheme, delta
FROM ({WAVE_CHANGES_SQL})
WHERE wave_from = 2022 AND theme IS NOT NULL
QUALIFY rank <= 3
"""

ENDPOINT_SCORES_SQL = f"""
SELECT themes.theme, scores.subtheme,
    max(mean_score) FILTER (wave = 2019) AS score_first, max(mean_score) FILTER (wave = 2024) AS score_last
FROM {_SCORES_WITH_CATALOG}
WHERE themes.theme IS NOT NULL
GROUP BY ALL
ORDER BY themes.theme, score_last, scores.subtheme
"""

# The theme narrative, excluding its two free-text columns.
THEME_FINDINGS_SQL = f"""
WITH lowest AS (
    FROM ({ENDPOINT_SCORES_SQL})
    QUALIFY row_number() OVER (PARTITION BY theme ORDER BY round(score_last, 6), subtheme) = 1
), verdicts AS (
    SELECT theme, count(*) = count(*) FILTER (round(delta, 6) < 0) AS all_declined
    FROM ({WAVE_CHANGES_SQL})
    WHERE wave_from = 2022
    GROUP BY theme
)
SELECT theme, steepest.subtheme AS steepest_subtheme, delta AS steepest_delta,
    lowest.subtheme AS lowest_subtheme, score_last AS lowest_score, all_declined
FROM ({LARGEST_DECLINES_SQL}) steepest JOIN verdicts USING (theme) LEFT JOIN lowest USING (theme)
WHERE rank = 1
"""

# The metrics used in the reading guidance, excluding the generated text.
GUIDANCE_FIGURES_SQL = f"""
SELECT theme, abs(steepest_delta) AS change_points, n_respondents,
    coalesce(n_tested, 0) AS n_tested, coalesce(n_significant, 0) AS n_significant
FROM ({THEME_FINDINGS_SQL})
LEFT JOIN (
    SELECT theme, max(n_responses) AS n_respondents FROM ({ANALYSIS_RESULTS_SQL}) WHERE wave = 2024 GROUP BY theme
) USING (theme)
LEFT JOIN (
    SELECT theme, count(*) AS n_tested, count(*) FILTER (significant) AS n_significant
    FROM ({SHIFT_TESTS_SQL}) GROUP BY theme
) USING (theme)
"""

SIGNIFICANCE_REPORT_SQL = f"""
SELECT DISTINCT tests.theme, item, item_text, tests.subtheme,
    chi2, round_even(chi2, 1) AS chi2_rounded, p_value, dof, significant
FROM ({SHIFT_TESTS_SQL}) tests JOIN ({ANALYSIS_RESULTS_SQL}) USING (item)
WHERE wave = 2024 AND tests.theme IS NOT NULL
ORDER BY tests.theme, chi2 DESC, item
"""

SIGNIFICANCE_DISPLAY_SQL = f"""
SELECT theme AS "Theme", item AS "Question", item_text AS "Wording", subtheme AS "Subtheme",
    chi2_rounded AS "Chi-square", p_value AS "p-value", significant AS "Significant"
FROM ({SIGNIFICANCE_REPORT_SQL})
ORDER BY theme, chi2 DESC, item
"""

RESPONSE_DISTRIBUTION_SQL = f"""
WITH chosen AS (
    SELECT item FROM ({SHIFT_TESTS_SQL})
    WHERE theme IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY theme ORDER BY round(chi2, 6) DESC, item) = 1
)
SELECT theme, item, item_text, wave, {RESPONSE_ROWS}
FROM ({ANALYSIS_RESULTS_SQL}) JOIN chosen USING (item)
WHERE wave IN (2019, 2024)
"""

REPORT_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{report}' AS report, theme, count(*) AS n_rows FROM ({query}) GROUP BY theme"
    for report, query in {
        "list_themes": LIST_THEMES_SQL,
        "theme_trends": THEME_TRENDS_SQL,
        "subtheme_trends": SUBTHEME_TRENDS_SQL,
        "change_matrix": CHANGE_MATRIX_SQL,
        "significance_report": SIGNIFICANCE_REPORT_SQL,
        "response_distribution": RESPONSE_DISTRIBUTION_SQL,
        "largest_declines": LARGEST_DECLINES_SQL,
        "endpoint_scores": ENDPOINT_SCORES_SQL,
        "theme_narrative": THEME_FINDINGS_SQL,
    }.items()
)
