"""Column names, keys and explicit schemas.

Each result row holds the responses of one staff *group* to one question (*item*) in one year (*wave*).
A group is keyed by agency (``org1``), unit within the agency (``org2``) and staff ``segment``. ID 0 and a null
segment mean "all", so rollup and detail rows share a table. Group, wave and item together identify a *cell*.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

UNIT_KEYS = ("org1", "org2")
GROUP_KEYS = (*UNIT_KEYS, "segment")
CELL_KEYS = ("wave", "item", *GROUP_KEYS)
UNIT_WAVE_KEYS = (*UNIT_KEYS, "wave")

SUBTHEME_ID_COLUMNS = ("theme_id", "subtheme_id")
SUBTHEME_LABEL_COLUMNS = ("theme_id", "theme", "subtheme_id", "subtheme")

# Percentage columns for each point on the answer scale, each opt-out answer and each response category.
ANSWER_COLUMNS = ("pct_1", "pct_2", "pct_3", "pct_4", "pct_5")
OPT_OUT_COLUMNS = ("pct_6", "pct_7")
SHARE_LABELS = {
    "pct_positive": "Positive",
    "pct_neutral": "Neutral",
    "pct_negative": "Negative",
}
MEASURE_COLUMNS = (
    "score100",
    "n_responses",
    *SHARE_LABELS,
    "agree",
    *ANSWER_COLUMNS,
    *OPT_OUT_COLUMNS,
    "score5",
)

# Maps the published CSV headers to internal column names.
PUBLISHED_HEADERS = {
    "SURVEYR": "wave",
    "QUESTION": "item",
    "LEVEL1ID": "org1",
    "LEVEL2ID": "org2",
    "BYCOND": "segment",
    "DEMCODE": "segment_code",
    "SCORE100": "score100",
    "ANSCOUNT": "n_responses",
    "POSITIVE": "pct_positive",
    "NEUTRAL": "pct_neutral",
    "NEGATIVE": "pct_negative",
    "AGREE": "agree",
    **{f"answer{option}": f"pct_{option}" for option in range(1, 8)},
    "SCORE5": "score5",
    "ORG_NAME": "org_name",
    "FOOTNOTE": "footnote",
    "TITLE_E": "item_text",
    "INDICATORID": "theme_id",
    "INDICATORENG": "theme",
    "SUBINDICATORID": "subtheme_id",
    "SUBINDICATORENG": "subtheme",
}
OPTIONAL_COLUMNS = ("org_name", "footnote")

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_FLAG = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RESULT_COLUMNS = {
    "wave": _INT,
    "item": _TEXT,
    "org1": _LONG,
    "org2": _LONG,
    "segment": _TEXT,
    "segment_code": _TEXT,
    **{
        name: _DOUBLE if name in ("agree", "score5") else _INT
        for name in MEASURE_COLUMNS
    },
}

RESULTS_SCHEMA = _build_schema(**_RESULT_COLUMNS, org_name=_TEXT, footnote=_TEXT)
REVISIONS_SCHEMA = _build_schema(
    revision_id=_LONG, revised_at=TimestampType(), withdrawn=_FLAG, **_RESULT_COLUMNS
)
TAXONOMY_SCHEMA = _build_schema(
    wave=_INT,
    org1=_TEXT,
    segment=_TEXT,
    item=_TEXT,
    item_text=_TEXT,
    theme_id=_LONG,
    theme=_TEXT,
    subtheme_id=_LONG,
    subtheme=_TEXT,
)
CSV_LINES_SCHEMA = _build_schema(file_id=_LONG, line_no=_LONG, line_text=_TEXT)
CSV_FILES_SCHEMA = _build_schema(file_id=_LONG, file_bytes=BinaryType())

ITEM_CORRELATIONS_SCHEMA = _build_schema(
    item_a=_TEXT, item_b=_TEXT, pearson_r=_DOUBLE, p_value=_DOUBLE
)
SHIFT_TESTS_SCHEMA = _build_schema(
    item=_TEXT,
    theme=_TEXT,
    subtheme=_TEXT,
    chi2=_DOUBLE,
    p_value=_DOUBLE,
    dof=_INT,
    significant=_FLAG,
)
