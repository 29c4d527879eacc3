"""DuckDB SQL equivalents of the ``wavetally.queries.models`` queries that have a closed-form solution."""

from wavetally.queries.benchmarks_sql import IS_UNIT, UNIT_SCORES_SQL
from wavetally.queries.tables_sql import ITEM_TAXONOMY_SQL, PANEL_ITEMS_SQL

UNIT_PROFILES_SQL = f"""
WITH observed AS (
    SELECT org1, org2, wave, subtheme_id, avg(score100) AS own_score
    FROM survey_results JOIN ({ITEM_TAXONOMY_SQL}) USING (item)
    WHERE {IS_UNIT} AND score100 <> 9999 AND subtheme_id IS NOT NULL
    GROUP BY ALL
), wanted AS (
    SELECT *, unnest((SELECT list(DISTINCT subtheme_id) FROM observed)) AS subtheme_id
    FROM (SELECT DISTINCT org1, org2, wave FROM observed)
)
SELECT wanted.*, coalesce(own_score, avg(own_score) OVER (PARTITION BY subtheme_id)) AS score,
    own_score IS NULL AS is_filled
FROM wanted LEFT JOIN observed USING (org1, org2, wave, subtheme_id)
"""

SUBTHEME_RELIABILITY_SQL = f"""
WITH scales AS (
    SELECT item, subtheme_id, count(*) OVER (PARTITION BY subtheme_id) AS n_items
    FROM ({PANEL_ITEMS_SQL}) JOIN ({ITEM_TAXONOMY_SQL}) USING (item)
    WHERE in_panel AND subtheme_id IS NOT NULL
), complete AS (
    FROM ({UNIT_SCORES_SQL}) JOIN scales USING (item)
    QUALIFY count(*) OVER (PARTITION BY org1, org2, wave, subtheme_id) = n_items
), of_items AS (
    SELECT wave, subtheme_id, n_items, sum(variance) AS item_variances
    FROM (SELECT wave, subtheme_id, n_items, item, var_samp(score) AS variance FROM complete GROUP BY ALL)
    GROUP BY ALL
), of_totals AS (
    SELECT wave, subtheme_id, count(*) AS n_units, var_samp(total) AS total_variance
    FROM (SELECT wave, subtheme_id, org1, org2, round(sum(score), 11) AS total FROM complete GROUP BY ALL)
    GROUP BY ALL
)
SELECT wave, subtheme_id, n_items, n_units,
    n_items / (n_items - 1) * (1 - item_variances / nullif(total_variance, 0)) AS alpha
FROM of_items JOIN of_totals USING (wave, subtheme_id)
WHERE n_items >= 2 AND n_units >= 2
"""

# The p-value uses the finite series for Student's t-distribution, with terms expressed via the gamma function.
CROSS_UNIT_ITEM_CORRELATIONS_SQL = f"""
WITH scores AS (
    FROM ({UNIT_SCORES_SQL}) SEMI JOIN ({ITEM_TAXONOMY_SQL}) USING (item)
), pairs AS (
    SELECT wave, a.item AS item_a, b.item AS item_b, count(*) AS n_units,
        if(min(a.score) < max(a.score) AND min(b.score) < max(b.score),
            greatest(-1, least(1, corr(a.score, b.score))), NULL) AS pearson_r
    FROM scores a JOIN scores b USING (wave, org1, org2)
    WHERE a.item < b.item
    GROUP BY ALL
    HAVING n_units >= 3
)
SELECT *,
    1 - n_units % 2 * 2 / pi() * asin(abs(pearson_r)) - abs(pearson_r) / sqrt(pi()) * coalesce(list_sum(
        [exp(lgamma(k / 2 + 0.5) - lgamma(k / 2 + 1)) * pow(1 - pearson_r * pearson_r, k / 2)
         FOR k IN range(n_units % 2, n_units - 2, 2)]), 0) AS p_value
FROM pairs
"""
