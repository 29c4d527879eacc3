"""DuckDB SQL equivalents of the ``wavetally.queries.ingestion`` queries, using the default settings."""

from wavetally.queries import tables_sql
from wavetally.schema import PUBLISHED_HEADERS, RESULTS_SCHEMA, TAXONOMY_SCHEMA

# Split line_text into unquoted CSV fields; empty fields become null.
_PARSED_FIELDS = """list_transform(
    regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1),
    lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), ''))"""
_INTEGER_PATTERN = "'[+-]?[0-9]+'"
_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

_RESULT_TYPES = {
    f"fields[{i}]": (field.name, field.dataType.simpleString())
    for i, field in enumerate(RESULTS_SCHEMA, 1)
}
_NUMERIC_FIELDS_VALID = " AND ".join(
    f"({field} IS NULL OR regexp_full_match({field}, {_DECIMAL_PATTERN if dtype == 'double' else _INTEGER_PATTERN})"
    f" AND coalesce(isfinite(try_cast({field} AS {dtype})), false))"
    for field, (_, dtype) in _RESULT_TYPES.items()
    if dtype != "string"
)

_TYPED_RESULTS = ", ".join(
    f"try_cast({field} AS {dtype}) AS {name}"
    for field, (name, dtype) in _RESULT_TYPES.items()
)
_TYPED_TAXONOMY = ", ".join(
    f"fields[{i}]::{f.dataType.simpleString()} AS {f.name}"
    for i, f in enumerate(TAXONOMY_SCHEMA, 1)
)

JUDGED_LINES_SQL = f"""
SELECT *, CASE
        WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN len(fields) <> 22 THEN 'field_count'
        WHEN NOT ({_NUMERIC_FIELDS_VALID}) THEN 'bad_value'
    END AS reason
FROM (SELECT *, {_PARSED_FIELDS} AS fields FROM results_csv_lines)
"""

SOUND_RESULT_RECORDS_SQL = f"""
SELECT {_TYPED_RESULTS}
FROM ({JUDGED_LINES_SQL})
WHERE line_no <> 1 AND reason IS NULL
"""

REJECTED_RESULT_LINES_SQL = f"""
SELECT file_id, line_no, reason, line_text FROM ({JUDGED_LINES_SQL}) WHERE line_no <> 1 AND reason IS NOT NULL
"""

INFERRED_RESULTS_SCHEMA_SQL = f"""
WITH lines AS (
    SELECT file_id, line_no, {_PARSED_FIELDS} AS fields
    FROM (SELECT * REPLACE (if(line_no = 1, ltrim(line_text, chr(65279)), line_text) AS line_text)
          FROM results_csv_lines)
), header AS (
    SELECT arg_min(fields, file_id) AS fields FROM lines WHERE line_no = 1
), names AS (
    SELECT generate_subscripts(fields, 1)::int AS position, unnest(fields) AS column_name FROM header
), cells AS (
    SELECT generate_subscripts(fields, 1) AS position, unnest(fields) AS value
    FROM lines WHERE line_no <> 1 AND len(fields) = (SELECT len(fields) FROM header)
)
SELECT position, column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN 100 * count_if(regexp_full_match(value, {_INTEGER_PATTERN}) AND try_cast(value AS bigint) IS NOT NULL)
            >= 99 * count(value) THEN 'bigint'
        WHEN 100 * count_if(regexp_full_match(value, {_DECIMAL_PATTERN})) >= 99 * count(value) THEN 'double'
        ELSE 'string'
    END AS data_type,
    count(value) AS n_values
FROM names LEFT JOIN cells USING (position)
GROUP BY position, column_name
"""

_TAXONOMY_LINES = r"""
WITH texts AS (
    SELECT file_id, array_to_string(
        [chr(('0x' || byte)::int) FOR byte IN regexp_extract_all(regexp_replace(hex(file_bytes), '^EFBBBF', ''), '..')],
        '') AS text
    FROM taxonomy_csv_files
), records AS (
    SELECT file_id, regexp_extract_all(text, '(?:[^"\r\n]|"[^"]*")+') AS lines FROM texts
)
SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line_text FROM records
"""

TAXONOMY_RECORDS_SQL = f"""
SELECT {_TYPED_TAXONOMY} FROM (SELECT {_PARSED_FIELDS} AS fields FROM ({_TAXONOMY_LINES}) WHERE line_no <> 1)
"""


def _align_fields_by_header(lines_sql: str, column_names: list[str]) -> str:
    """Return SQL that reorders each line's ``fields`` to match ``column_names``, using the file's header.

    Unrecognized columns are collected in ``extras``. Lines whose field count differs from the header's are dropped.
    """
    header_by_column = {
        name: header.upper() for header, name in PUBLISHED_HEADERS.items()
    }
    known_headers = [header_by_column[name] for name in column_names]
    return f"""
    WITH split AS MATERIALIZED (
        SELECT file_id, line_no, {_PARSED_FIELDS} AS found
        FROM (SELECT * REPLACE (if(line_no = 1, ltrim(line_text, chr(65279)), line_text) AS line_text) FROM ({lines_sql}))
    ), headers AS (
        SELECT file_id, [upper(name) FOR name IN found] AS names FROM split WHERE line_no = 1
    )
    SELECT [found[list_position(names, name)] FOR name IN {known_headers}] AS fields,
        list_sort([names[i] || '=' || found[i] FOR i IN generate_series(1, len(names))
                   IF found[i] IS NOT NULL AND NOT list_contains({known_headers}, names[i])]) AS extras
    FROM split JOIN headers USING (file_id)
    WHERE line_no <> 1 AND len(found) = len(names)
    """


RESULTS_BY_HEADER_SQL = f"""
WITH arranged AS MATERIALIZED ({_align_fields_by_header("FROM mixed_results_csv_lines", RESULTS_SCHEMA.names)})
SELECT {_TYPED_RESULTS}, extras FROM arranged WHERE {_NUMERIC_FIELDS_VALID}
"""

_MIXED_TAXONOMY_LINES = f"WITH taxonomy_csv_files AS (FROM mixed_taxonomy_csv_files) FROM ({_TAXONOMY_LINES})"

MIXED_LAYOUT_ANALYSIS_SQL = f"""
WITH survey_results AS MATERIALIZED ({RESULTS_BY_HEADER_SQL}),
    survey_taxonomy AS MATERIALIZED (
        SELECT {_TYPED_TAXONOMY} FROM ({_align_fields_by_header(_MIXED_TAXONOMY_LINES, TAXONOMY_SCHEMA.names)}))
FROM ({tables_sql.ANALYSIS_RESULTS_SQL})
"""

BUILT_TABLES_SQL = {
    "raw": "FROM survey_results",
    "item_taxonomy": tables_sql.ITEM_TAXONOMY_SQL,
    "subtheme_catalog": tables_sql.SUBTHEME_CATALOG_SQL,
    "overall_results": tables_sql.OVERALL_RESULTS_SQL,
    "segment_results": tables_sql.SEGMENT_RESULTS_SQL,
    "analysis_results": tables_sql.ANALYSIS_RESULTS_SQL,
    "subtheme_scores": tables_sql.SUBTHEME_SCORES_SQL,
    "wave_changes": tables_sql.WAVE_CHANGES_SQL,
    "item_correlations": tables_sql.ITEM_CORRELATIONS_SQL,
    "shift_tests": tables_sql.SHIFT_TESTS_SQL,
}

TABLE_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows FROM ({query})"
    for name, query in BUILT_TABLES_SQL.items()
)

# Prepend to a query to run it against the CSV files instead of the typed source tables.
CSV_PUBLICATION_CTE = f"""
WITH survey_results AS MATERIALIZED ({SOUND_RESULT_RECORDS_SQL}),
    survey_taxonomy AS MATERIALIZED ({TAXONOMY_RECORDS_SQL})
"""

CSV_TABLE_SIZES_SQL = f"{CSV_PUBLICATION_CTE} FROM ({TABLE_SIZES_SQL})"

CORE_TABLE_SIZES_SQL = f"""
SELECT table_name, NULL::bigint AS rows_before, n_rows
FROM ({CSV_TABLE_SIZES_SQL})
WHERE table_name IN ('raw', 'item_taxonomy', 'subtheme_catalog', 'overall_results', 'analysis_results')
"""
