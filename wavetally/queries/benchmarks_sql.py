"""DuckDB reference SQL for ``wavetally.queries.benchmarks``, using the default spec."""

from wavetally.queries.quality_sql import ESTIMATED_ANSWER_COUNTS_SQL
from wavetally.queries.tables_sql import ITEM_TAXONOMY_SQL

IS_UNIT = "org1 <> 0 AND org2 <> 0 AND segment IS NULL"

CELL_SCORES_SQL = """
SELECT wave, item, org1, org2, segment, avg(score100) AS score
FROM survey_results
WHERE score100 <> 9999
GROUP BY ALL
"""

UNIT_SCORES_SQL = f"SELECT * EXCLUDE (segment) FROM ({CELL_SCORES_SQL}) WHERE {IS_UNIT}"

AGENCY_GAPS_TO_OVERALL_SQL = f"""
WITH cells AS (FROM ({CELL_SCORES_SQL}) WHERE org2 = 0 AND segment IS NULL)
SELECT agency.org1, wave, subtheme_id, count(*) AS n_items,
    avg(agency.score) AS agency_score, avg(everyone.score) AS overall_score, agency_score - overall_score AS gap
FROM cells agency JOIN cells everyone USING (wave, item) JOIN ({ITEM_TAXONOMY_SQL}) USING (item)
WHERE agency.org1 <> 0 AND everyone.org1 = 0 AND subtheme_id IS NOT NULL
GROUP BY agency.org1, wave, subtheme_id
"""

UNIT_RANKINGS_SQL = f"""
SELECT *,
    rank() OVER (PARTITION BY wave, item, org1 ORDER BY score DESC) AS agency_rank,
    count(*) OVER (PARTITION BY wave, item, org1) AS n_agency_units,
    (rank() OVER (PARTITION BY wave, item ORDER BY score) - 1) / count(*) OVER (PARTITION BY wave, item)
        AS share_below
FROM ({UNIT_SCORES_SQL})
"""

UNIT_OUTLIERS_SQL = f"""
SELECT org1, org2, wave,
    count(*) FILTER (is_compared) AS n_compared,
    count(*) FILTER (is_compared AND round(score, 6) < round(q1 - 1.5 * (q3 - q1), 6)) AS n_low,
    count(*) FILTER (is_compared AND round(score, 6) > round(q3 + 1.5 * (q3 - q1), 6)) AS n_high
FROM (
    SELECT *, count(*) OVER agency >= 5 AS is_compared,
        quantile_cont(score, 0.25) OVER agency AS q1, quantile_cont(score, 0.75) OVER agency AS q3
    FROM ({UNIT_SCORES_SQL})
    WINDOW agency AS (PARTITION BY org1, wave, item)
)
GROUP BY ALL
"""

SEGMENT_GAPS_SQL = f"""
SELECT org1, org2, split_part(segment, '=', 1) AS family, wave, item, count(*) AS n_segments,
    first(segment ORDER BY score DESC, segment) AS top_segment,
    first(segment ORDER BY score, segment) AS bottom_segment,
    max(score) - min(score) AS gap
FROM ({CELL_SCORES_SQL})
WHERE contains(segment, '=')
GROUP BY ALL
HAVING n_segments >= 2
"""

SEGMENT_DIFFERENCE_TESTS_SQL = f"""
WITH cells AS (
    SELECT org1, org2, split_part(segment, '=', 1) AS family, wave, item, segment, min(counts) AS counts
    FROM ({ESTIMATED_ANSWER_COUNTS_SQL})
    WHERE contains(segment, '=') AND list_min(counts) >= 0 AND n_estimated > 0
    GROUP BY ALL
    HAVING count(DISTINCT counts) = 1
), entries AS (
    SELECT *, list_sum(counts)
        * sum(observed) OVER (PARTITION BY org1, org2, family, wave, item, answer)
        / sum(observed) OVER (PARTITION BY org1, org2, family, wave, item) AS expected
    FROM (SELECT *, unnest(counts) AS observed, unnest(range(5)) AS answer FROM cells)
), tested AS (
    SELECT org1, org2, family, wave, item, count(DISTINCT segment) AS n_segments,
        sum(pow(observed - expected, 2) / expected) AS chi2, (4 * (n_segments - 1))::int AS dof
    FROM entries
    GROUP BY org1, org2, family, wave, item
    HAVING n_segments >= 2 AND min(expected) > 0
)
SELECT *,
    if(chi2 = 0, 1, list_sum([exp(j * ln(nullif(chi2, 0) / 2) - chi2 / 2 - lgamma(j + 1)) FOR j IN range(dof // 2)]))
        AS p_value,
    p_value < 0.05 AS significant
FROM tested
"""

# The exact counts that ``approx_group_counts`` estimates.
EXACT_GROUP_COUNTS_SQL = """
SELECT item, wave, count(*) AS n_rows, count(DISTINCT row(org1, org2, segment)) AS n_groups
FROM survey_results
WHERE score100 <> 9999
GROUP BY ROLLUP (item, wave)
HAVING n_rows > 0
"""
