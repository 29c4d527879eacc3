"""DuckDB SQL equivalents of the queries in ``wavetally.queries.revisions``, using the default settings."""

from wavetally.queries.groups_sql import GROUP_SUBTHEME_SCORES_SQL, SAME_GROUP

SAME_CELL = f"{SAME_GROUP} AND a.wave = b.wave AND a.item = b.item"

WINNING_REVISIONS_SQL = """
FROM result_revisions
QUALIFY row_number() OVER (
    PARTITION BY wave, item, org1, org2, segment ORDER BY revised_at DESC, revision_id DESC) = 1
"""

REVISED_RESULTS_SQL = f"""
SELECT * EXCLUDE (org_name, footnote) FROM survey_results a ANTI JOIN result_revisions b ON {SAME_CELL}
UNION ALL BY NAME
SELECT * EXCLUDE (revised_at, withdrawn) FROM ({WINNING_REVISIONS_SQL}) WHERE NOT withdrawn
"""

REVISED_SCORE_DIFFERENCES_SQL = f"""
WITH revised AS ({REVISED_RESULTS_SQL}), versions AS (
    SELECT *, 'before' AS side FROM ({GROUP_SUBTHEME_SCORES_SQL})
    UNION ALL
    (WITH survey_results AS (FROM revised) SELECT *, 'after' FROM ({GROUP_SUBTHEME_SCORES_SQL}))
), compared AS (
    SELECT org1, org2, segment, wave, theme_id, subtheme_id,
        if(count(*) = 2, 'changed', if(min(side) = 'after', 'added', 'removed')) AS change,
        max(mean_score) FILTER (side = 'before') AS score_before,
        max(mean_score) FILTER (side = 'after') AS score_after
    FROM versions
    GROUP BY ALL
)
FROM compared WHERE change <> 'changed' OR abs(score_after - score_before) > 1e-9
"""
