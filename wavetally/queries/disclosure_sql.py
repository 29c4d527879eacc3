"""DuckDB SQL equivalents of the ``wavetally.queries.disclosure`` queries, using the default settings."""

_DISCLOSURES_CTE = """
WITH totals_and_units AS (
    FROM census_results WHERE org1 <> 0 AND segment IS NULL
), published AS (
    SELECT org1, org2, wave, item, n_responses::bigint AS n, score100::bigint AS score
    FROM totals_and_units
    WHERE score100 <> 9999 AND n_responses <> 9999 AND n_responses > 0
    QUALIFY row_number() OVER (PARTITION BY org1, org2, wave, item ORDER BY n_responses DESC, score100 DESC) = 1
), withheld AS (
    SELECT org1, org2, wave, item FROM totals_and_units WHERE org2 <> 0
    GROUP BY ALL HAVING count(nullif(score100, 9999)) = 0
), units AS (
    SELECT org1, wave, item, sum(n) AS n, sum(n * score) AS points FROM published WHERE org2 <> 0 GROUP BY ALL
), disclosures AS (
    SELECT org1, withheld.org2, wave, item, (agency.n - coalesce(units.n, 0))::bigint AS n_hidden,
        count(*) OVER (PARTITION BY org1, wave, item) AS n_withheld,
        (agency.n * agency.score - coalesce(points, 0)) / n_hidden AS derived_score,
        (agency.n + coalesce(units.n, 0)) / 2 / n_hidden AS margin
    FROM withheld JOIN published agency USING (org1, wave, item) LEFT JOIN units USING (org1, wave, item)
    WHERE agency.org2 = 0 AND n_hidden BETWEEN 1 AND 9
)"""

WITHHELD_SCORE_DISCLOSURES_SQL = f"{_DISCLOSURES_CTE} FROM disclosures"

PROTECTED_RELEASE_SQL = f"""
{_DISCLOSURES_CTE}, candidates AS (
    SELECT *, if(org2 = 0, 0, n) AS gain,
        n_hidden + sum(gain) OVER (PARTITION BY org1, wave, item) >= 10 AS units_suffice,
        n_hidden + sum(gain) OVER (PARTITION BY org1, wave, item ORDER BY n, org2) - gain AS hidden_before
    FROM published JOIN (SELECT DISTINCT org1, wave, item, n_hidden FROM disclosures) USING (org1, wave, item)
), suppressed AS (
    SELECT org1, org2, wave, item, true AS chosen FROM candidates
    WHERE if(units_suffice, org2 <> 0 AND hidden_before < 10, org2 = 0)
), flagged AS (
    SELECT *, chosen IS NOT NULL AND segment IS NULL AS is_suppressed
    FROM census_results LEFT JOIN suppressed USING (org1, org2, wave, item)
)
SELECT wave, item, org1, org2, segment, if(is_suppressed, 9999, score100) AS score100,
    if(is_suppressed, 9999, n_responses) AS n_responses, is_suppressed
FROM flagged
"""
