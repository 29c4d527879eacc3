"""DuckDB SQL equivalents of the ``wavetally.queries.quality`` queries, using the default settings."""

from wavetally.queries.tables_sql import (
    ANSWER_COUNTS,
    CLEANED_MEASURES,
    HAS_ANSWERS,
    IS_CENTRAL,
    IS_OVERALL,
    ITEM_TAXONOMY_SQL,
    OVERALL_RESULTS_SQL,
)
from wavetally.schema import MEASURE_COLUMNS, RESULTS_SCHEMA

LEVEL = """CASE
    WHEN segment IS NOT NULL THEN if(org1 = 0, 'segment', 'agency_segment')
    WHEN org2 = 0 THEN if(org1 = 0, 'overall', 'agency')
    ELSE if(org1 = 0, 'other', 'unit')
END"""

_RESULTS_WITH_SENTINELS_NULLED = f"""(
    SELECT * REPLACE ({", ".join(f"nullif({name}, 9999) AS {name}" for name in MEASURE_COLUMNS)}) FROM survey_results)"""

RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT {position} AS position, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
        count(*) FILTER ({field.name} IS NULL) AS n_null,
        count(*) FILTER ({f"{field.name} = 9999" if field.name in MEASURE_COLUMNS else "false"}) AS n_sentinel
    FROM survey_results"""
    for position, field in enumerate(RESULTS_SCHEMA, 1)
)

LIST_WAVES_SQL = (
    "SELECT wave, count(*) AS n_rows FROM survey_results GROUP BY wave ORDER BY wave"
)

COVERAGE_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows,
    count(DISTINCT item) FILTER (is_scored) AS n_scored_items,
    count(DISTINCT item) FILTER (is_stable) AS n_stable_items
FROM ({OVERALL_RESULTS_SQL})
"""

TAXONOMY_PREVIEW_SQL = f"""
SELECT (row_number() OVER (ORDER BY theme_id, subtheme_id, item))::int AS position,
    item, theme, subtheme, item_text[:50] || '...' AS short_text
FROM ({ITEM_TAXONOMY_SQL})
QUALIFY position <= 15
"""

CLEAN_MEASURES_SQL = f"""
SELECT wave, item, org1, org2, segment, segment_code, {LEVEL} AS level, {CLEANED_MEASURES} FROM survey_results
"""

ESTIMATED_ANSWER_COUNTS_SQL = f"""
SELECT wave, item, org1, org2, segment, n_responses,
    {ANSWER_COUNTS} AS counts, list_sum(counts)::bigint AS n_estimated
FROM survey_results
WHERE {HAS_ANSWERS}
"""

INVALID_RESULTS_SQL = f"""
SELECT wave, item, org1, org2, segment,
    coalesce(list_min(percents) < 0 OR list_max(percents) > 100 OR score5 NOT BETWEEN 1 AND 5 OR n_responses < 1,
        false) AS bad_range,
    coalesce(pct_1::bigint + pct_2 + pct_3 + pct_4 + pct_5 NOT BETWEEN 98 AND 102, false) AS bad_answer_sum,
    coalesce(pct_positive::bigint + pct_neutral + pct_negative NOT BETWEEN 99 AND 101, false) AS bad_share_sum
FROM (SELECT *, [score100, agree, *COLUMNS('^pct_')] AS percents FROM {_RESULTS_WITH_SENTINELS_NULLED})
WHERE bad_range OR bad_answer_sum OR bad_share_sum
"""

REPEATED_CELLS_SQL = f"""
SELECT wave, item, org1, org2, segment,
    count(*) AS n_rows, count(DISTINCT row({", ".join(MEASURE_COLUMNS)})) AS n_versions,
    min(score100) AS min_score, max(score100) AS max_score
FROM {_RESULTS_WITH_SENTINELS_NULLED}
GROUP BY ALL
HAVING n_rows > 1
"""

TAXONOMY_AUDIT_SQL = f"""
SELECT item,
    count(*) FILTER (is_result) AS n_result_rows,
    count(DISTINCT subtheme_id) AS n_subthemes,
    count(DISTINCT item_text) AS n_wordings,
    CASE
        WHEN bool_and(is_result) THEN 'unlisted'
        WHEN n_result_rows = 0 THEN 'unused'
        WHEN n_subthemes = 0 THEN 'unthemed'
        WHEN n_subthemes > 1 THEN 'moved'
        WHEN n_wordings > 1 THEN 'reworded'
        ELSE 'ok'
    END AS status
FROM (
    SELECT item, true AS is_result FROM survey_results
    UNION ALL BY NAME
    SELECT item, false AS is_result, subtheme_id, item_text FROM survey_taxonomy WHERE {IS_CENTRAL}
)
GROUP BY item
"""

RECONCILED_TOTALS_SQL = """
WITH cells AS (
    SELECT org1, org2, wave, item, max(n_responses)::bigint AS n
    FROM survey_results
    WHERE org1 <> 0 AND segment IS NULL AND n_responses <> 9999
    GROUP BY ALL
), units AS (
    SELECT org1, wave, item, count(*) AS n_units, sum(n)::bigint AS unit_responses
    FROM cells WHERE org2 <> 0 GROUP BY ALL
)
SELECT units.*, n AS agency_responses,
    CASE WHEN n IS NULL THEN 'no_total' WHEN unit_responses > n THEN 'exceeded' ELSE 'ok' END AS status
FROM units LEFT JOIN (FROM cells WHERE org2 = 0) USING (org1, wave, item)
"""

MISSING_SCORE_RATES_SQL = f"""
SELECT org1, level, wave, count(*) AS n_rows,
    count(*) - count(nullif(score100, 9999)) AS n_missing, n_missing / n_rows AS missing_share
FROM (SELECT *, {LEVEL} AS level FROM survey_results)
SEMI JOIN (FROM survey_results WHERE {IS_OVERALL} AND score100 <> 9999) USING (wave, item)
GROUP BY ROLLUP (org1, level, wave)
HAVING n_rows > 0
"""
