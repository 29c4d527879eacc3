"""DuckDB SQL equivalents of the queries in ``wavetally.queries.tables``, using the default settings."""

from wavetally.schema import MEASURE_COLUMNS

IS_OVERALL = "org1 = 0 AND org2 = 0 AND segment IS NULL"
IS_CENTRAL = "org1 = '00' AND segment IS NULL"
N_WAVES = "(SELECT count(DISTINCT wave) FROM survey_results)"
WAVE_PAIRS = (
    "(VALUES (2019, 2020), (2020, 2022), (2022, 2024)) AS pairs(wave_from, wave_to)"
)
CLEANED_MEASURES = ", ".join(
    f"nullif({'round_even(agree, 0)::int' if name == 'agree' else name}, 9999) AS {name}"
    for name in MEASURE_COLUMNS
)
ANSWER_COUNTS = """list_transform(
    [pct_1, pct_2, pct_3, pct_4, pct_5], lambda pct: round_even(pct::double / 100 * n_responses, 0)::bigint)"""
HAS_ANSWERS = "9999 NOT IN (n_responses, pct_1, pct_2, pct_3, pct_4, pct_5)"

ITEM_TAXONOMY_SQL = f"""
SELECT item, item_text, theme_id, theme, subtheme_id, subtheme
FROM survey_taxonomy
WHERE {IS_CENTRAL}
QUALIFY row_number() OVER (PARTITION BY item ORDER BY theme_id, subtheme_id, item_text, theme, subtheme) = 1
"""

SUBTHEME_CATALOG_SQL = f"""
SELECT DISTINCT theme_id, theme, subtheme_id, subtheme FROM survey_taxonomy WHERE {IS_CENTRAL}
"""

OVERALL_RESULTS_SQL = f"""
SELECT wave, item, {CLEANED_MEASURES},
    coalesce(score100 <> 9999, false) AS is_scored,
    item IS NOT NULL AND count(DISTINCT wave) OVER (PARTITION BY item) = {N_WAVES} AS is_stable
FROM survey_results
WHERE {IS_OVERALL}
"""

SEGMENT_RESULTS_SQL = f"""
SELECT wave, item, segment, segment_code, {CLEANED_MEASURES}
FROM survey_results
WHERE org1 = 0 AND segment IS NOT NULL
"""

ANALYSIS_RESULTS_SQL = f"""
SELECT * FROM ({OVERALL_RESULTS_SQL}) JOIN ({ITEM_TAXONOMY_SQL}) USING (item)
"""

PANEL_ITEMS_SQL = f"""
WITH tested AS (
    SELECT item,
        count(DISTINCT wave) AS n_waves,
        count(nullif(score100, 9999)) AS n_scored_rows,
        n_waves = {N_WAVES} AS is_stable,
        item IN (SELECT item FROM survey_taxonomy WHERE {IS_CENTRAL}) AS is_listed,
        starts_with(item, 'Q73') AS is_excluded
    FROM survey_results
    WHERE {IS_OVERALL}
    GROUP BY item
)
SELECT *, is_stable AND is_listed AND NOT is_excluded AND n_scored_rows = 4 AS in_panel FROM tested
"""

PANEL_ROWS_SQL = f"""
SELECT * FROM ({ANALYSIS_RESULTS_SQL}) SEMI JOIN (FROM ({PANEL_ITEMS_SQL}) WHERE in_panel) USING (item)
"""

SUBTHEME_SCORES_SQL = f"""
SELECT wave, theme_id, theme, subtheme_id, subtheme, avg(score100) AS mean_score
FROM ({PANEL_ROWS_SQL})
GROUP BY ALL
"""

WAVE_CHANGES_SQL = f"""
WITH scores AS ({SUBTHEME_SCORES_SQL})
SELECT earlier.subtheme, earlier.theme, wave_from, wave_to,
    earlier.mean_score AS score_from, later.mean_score AS score_to, score_to - score_from AS delta
FROM {WAVE_PAIRS}
JOIN scores earlier ON earlier.wave = wave_from
JOIN scores later ON later.wave = wave_to AND later.subtheme_id = earlier.subtheme_id
"""

SCORE_VECTORS_SQL = f"""
SELECT item, list(score100 ORDER BY wave) AS scores
FROM ({PANEL_ROWS_SQL})
WHERE is_scored
GROUP BY item
HAVING list(wave ORDER BY wave) = [2019, 2020, 2022, 2024]
"""

ITEM_CORRELATIONS_SQL = f"""
WITH points AS (SELECT item, unnest(scores) AS score, unnest(range(4)) AS step FROM ({SCORE_VECTORS_SQL}))
SELECT a.item AS item_a, b.item AS item_b,
    nullif(corr(a.score, b.score), 'nan') AS pearson_r, 1 - abs(pearson_r) AS p_value
FROM points a JOIN points b ON a.step = b.step AND a.item < b.item
GROUP BY a.item, b.item
"""

# Testability predicate and chi-square test expressions for rows with counts_before and counts_after.
IS_TESTABLE = """
    list_min(counts_before || counts_after) >= 0 AND list_sum(counts_before) > 0 AND list_sum(counts_after) > 0
    AND list_min([counts_before[k] + counts_after[k] FOR k IN range(1, 6)]) > 0"""
_COLUMN_SHARE = (
    "((counts_before[k] + counts_after[k]) / list_sum(counts_before || counts_after))"
)
_CHI2 = " + ".join(
    f"pow({counts}[k] - list_sum({counts}) * {_COLUMN_SHARE}, 2) / (list_sum({counts}) * {_COLUMN_SHARE})"
    for counts in ("counts_before", "counts_after")
)
SHIFT_TEST_COLUMNS = f"""
    list_sum([{_CHI2} FOR k IN range(1, 6)]) AS chi2,
    exp(-chi2 / 2) * (1 + chi2 / 2) AS p_value, 4 AS dof, p_value < 0.05 AS significant"""

PAIRED_ANSWER_COUNTS_SQL = f"""
WITH counted AS (
    SELECT item, wave, {ANSWER_COUNTS} AS counts
    FROM ({PANEL_ROWS_SQL})
    QUALIFY count(*) OVER (PARTITION BY item, wave) = 1 AND {HAS_ANSWERS}
), paired AS (
    SELECT item, earlier.counts AS counts_before, later.counts AS counts_after
    FROM counted earlier JOIN counted later USING (item)
    WHERE earlier.wave = 2019 AND later.wave = 2024
)
SELECT *, {IS_TESTABLE} AS is_testable FROM paired
"""

SHIFT_TESTS_SQL = f"""
SELECT item, theme, subtheme, {SHIFT_TEST_COLUMNS}
FROM ({PAIRED_ANSWER_COUNTS_SQL}) JOIN ({ITEM_TAXONOMY_SQL}) USING (item)
WHERE is_testable
"""
