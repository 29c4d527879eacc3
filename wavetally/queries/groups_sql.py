"""DuckDB SQL equivalents of the ``wavetally.queries.groups`` queries, using the default settings."""

from wavetally.queries.reports_sql import RESPONSE_ROWS
from wavetally.queries.tables_sql import (
    ANSWER_COUNTS,
    HAS_ANSWERS,
    IS_TESTABLE,
    ITEM_TAXONOMY_SQL,
    N_WAVES,
    SHIFT_TEST_COLUMNS,
    WAVE_PAIRS,
)

SAME_GROUP = (
    "a.org1 = b.org1 AND a.org2 = b.org2 AND a.segment IS NOT DISTINCT FROM b.segment"
)

_FLAGGED_ROWS = f"""(
    SELECT results.*, theme_id, subtheme_id,
        count(DISTINCT wave) OVER series = {N_WAVES} AS is_stable,
        count(nullif(score100, 9999)) OVER series = 4
            AND items.item IS NOT NULL AND NOT starts_with(results.item, 'Q73') AS is_eligible
    FROM survey_results results LEFT JOIN ({ITEM_TAXONOMY_SQL}) items ON items.item = results.item
    WINDOW series AS (PARTITION BY org1, org2, segment, results.item))"""
_PANEL_ROWS = f"(FROM {_FLAGGED_ROWS} WHERE is_stable AND is_eligible)"

GROUP_COVERAGE_SQL = f"""
SELECT org1, org2, segment, count(*) AS n_rows, count(DISTINCT wave) AS n_waves, count(DISTINCT item) AS n_items,
    count(DISTINCT item) FILTER (score100 <> 9999) AS n_scored_items,
    count(DISTINCT item) FILTER (is_stable) AS n_stable_items,
    count(DISTINCT item) FILTER (is_stable AND is_eligible) AS n_panel_items
FROM {_FLAGGED_ROWS}
GROUP BY ALL
"""

GROUP_SCORE_VECTORS_SQL = f"""
SELECT org1, org2, segment, item, list(score100 ORDER BY wave) AS scores
FROM {_PANEL_ROWS}
WHERE score100 <> 9999
GROUP BY ALL
HAVING list(wave ORDER BY wave) = [2019, 2020, 2022, 2024]
"""

GROUP_SUBTHEME_SCORES_SQL = f"""
SELECT org1, org2, segment, wave, theme_id, subtheme_id, count(*) AS n_scores, avg(score100) AS mean_score
FROM {_PANEL_ROWS}
WHERE score100 <> 9999 AND theme_id IS NOT NULL AND subtheme_id IS NOT NULL
GROUP BY ALL
"""

GROUP_THEME_TRENDS_SQL = f"""
SELECT org1, org2, segment, wave, theme_id, count(*) AS n_subthemes, avg(mean_score) AS avg_score
FROM ({GROUP_SUBTHEME_SCORES_SQL})
GROUP BY ALL
"""

GROUP_WAVE_CHANGES_SQL = f"""
WITH scores AS ({GROUP_SUBTHEME_SCORES_SQL})
SELECT a.org1, a.org2, a.segment, a.theme_id, a.subtheme_id, wave_from, wave_to,
    a.mean_score AS score_from, b.mean_score AS score_to, score_to - score_from AS delta
FROM {WAVE_PAIRS}
JOIN scores a ON a.wave = wave_from
JOIN scores b ON b.wave = wave_to AND {SAME_GROUP} AND a.theme_id = b.theme_id AND a.subtheme_id = b.subtheme_id
"""

GROUP_LARGEST_DECLINES_SQL = f"""
SELECT org1, org2, segment, theme_id,
    (row_number() OVER (PARTITION BY org1, org2, segment, theme_id ORDER BY round(delta, 6), subtheme_id))::int
        AS rank,
    subtheme_id, delta
FROM ({GROUP_WAVE_CHANGES_SQL})
WHERE wave_from = 2022
QUALIFY rank <= 3
"""

GROUP_TREND_SLOPES_SQL = f"""
SELECT org1, org2, segment, theme_id, subtheme_id, series[1] AS score_first, series[-1] AS score_last, slope,
    list_bool_and([round(series[k + 1], 6) < round(series[k], 6) FOR k IN range(1, len(series))]) AS always_fell
FROM (
    SELECT org1, org2, segment, theme_id, subtheme_id,
        list(mean_score ORDER BY wave) AS series, covar_pop(mean_score, wave) / var_pop(wave) AS slope
    FROM ({GROUP_SUBTHEME_SCORES_SQL})
    GROUP BY ALL
    HAVING count(*) >= 2
)
"""

GROUP_ITEM_CORRELATIONS_SQL = f"""
WITH points AS (SELECT *, unnest(scores) AS score, unnest(range(4)) AS step FROM ({GROUP_SCORE_VECTORS_SQL}))
SELECT a.org1, a.org2, a.segment, a.item AS item_a, b.item AS item_b,
    nullif(corr(a.score, b.score), 'nan') AS pearson_r, 1 - abs(pearson_r) AS p_value
FROM points a JOIN points b ON {SAME_GROUP} AND a.step = b.step AND a.item < b.item
GROUP BY a.org1, a.org2, a.segment, a.item, b.item
"""

ITEM_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT org1, org2, segment, unnest([item_a, item_b]) AS item, unnest([item_b, item_a]) AS neighbour
    FROM ({GROUP_ITEM_CORRELATIONS_SQL})
    WHERE round(pearson_r, 9) > 0.95
), reachable AS (
    SELECT org1, org2, segment, item, item AS reached FROM ({GROUP_SCORE_VECTORS_SQL})
    UNION
    SELECT a.org1, a.org2, a.segment, a.item, neighbour
    FROM reachable a JOIN links b ON {SAME_GROUP} AND b.item = a.reached
)
SELECT org1, org2, segment, item, min(reached) AS cluster_item, count(*) AS cluster_size
FROM reachable
GROUP BY ALL
"""

_TESTED_TABLES = f"""(
    WITH counted AS (
        SELECT org1, org2, segment, item, wave, {ANSWER_COUNTS} AS counts
        FROM {_PANEL_ROWS}
        QUALIFY count(*) OVER (PARTITION BY org1, org2, segment, item, wave) = 1 AND {HAS_ANSWERS}
    ), paired AS (
        SELECT a.org1, a.org2, a.segment, a.item, a.counts AS counts_before, b.counts AS counts_after
        FROM counted a JOIN counted b ON {SAME_GROUP} AND a.item = b.item
        WHERE a.wave = 2019 AND b.wave = 2024
    )
    SELECT *, {SHIFT_TEST_COLUMNS} FROM paired WHERE {IS_TESTABLE})"""

GROUP_SHIFT_TESTS_SQL = f"SELECT org1, org2, segment, item, chi2, p_value, dof, significant FROM {_TESTED_TABLES}"

SHIFT_EFFECT_SIZES_SQL = f"""
WITH rated AS (
    SELECT *, list_sum(counts_before || counts_after)::bigint AS n_total,
        p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS ratio
    FROM {_TESTED_TABLES}
)
SELECT org1, org2, segment, item, n_total, sqrt(chi2 / n_total) AS cramers_v, p_value,
    min(ratio) OVER (ORDER BY p_value DESC) AS q_value, q_value < 0.05 AS is_discovery
FROM rated
"""

GROUP_RESPONSE_DRILLDOWN_SQL = f"""
WITH chosen AS (
    FROM ({GROUP_SHIFT_TESTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY org1, org2, segment ORDER BY round(chi2, 6) DESC, item) = 1
)
SELECT a.org1, a.org2, a.segment, a.item, wave, {RESPONSE_ROWS}
FROM chosen a JOIN survey_results b ON {SAME_GROUP} AND a.item = b.item
WHERE wave IN (2019, 2024)
"""

GROUP_TABLE_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({query})"
    for name, query in {
        "group_item_history": "SELECT DISTINCT org1, org2, segment, item FROM survey_results",
        "group_subtheme_scores": GROUP_SUBTHEME_SCORES_SQL,
        "group_coverage": GROUP_COVERAGE_SQL,
        "group_score_vectors": GROUP_SCORE_VECTORS_SQL,
        "group_shift_tests": GROUP_SHIFT_TESTS_SQL,
        "group_theme_trends": GROUP_THEME_TRENDS_SQL,
        "group_wave_changes": GROUP_WAVE_CHANGES_SQL,
    }.items()
)

# The structured columns of the agency briefings, excluding the free-text summary.
AGENCY_FINDINGS_SQL = f"""
SELECT org1, theme_id,
    first(subtheme_id ORDER BY round(delta, 6), subtheme_id) AS steepest_subtheme_id,
    first(delta ORDER BY round(delta, 6), subtheme_id) AS steepest_delta,
    first(subtheme_id ORDER BY round(score_to, 6), subtheme_id) AS lowest_subtheme_id,
    first(score_to ORDER BY round(score_to, 6), subtheme_id) AS lowest_score,
    max(round(delta, 6)) < 0 AS all_declined
FROM ({GROUP_WAVE_CHANGES_SQL})
WHERE wave_from = 2022 AND org1 <> 0 AND org2 = 0 AND segment IS NULL
GROUP BY ALL
"""
