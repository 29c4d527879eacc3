"""Generate a synthetic dataset with every edge case the tables allow. The malformed CSV lines are intentional."""

from __future__ import annotations

import random
from itertools import product
from pathlib import Path

from tests.builders import (
    WAVES,
    Record,
    format_csv_lines,
    listing,
    result,
    make_revision,
    write_parquet,
)
from wavetally import schema

INT32_MAX = 2**31 - 1

# The last two items sort in opposite orders by code point and by UTF-16 code unit.
ITEMS = [
    *"ABCDEFGHIJ",
    "a",
    "A ",
    "Q73x",
    "Q173",
    "\N{FULLWIDTH DIGIT ONE}",
    "\U0001f600",
]
SEGMENTS = [
    "age=a",
    "age=b",
    "age=c=d",
    "=x",
    "=y",
    "site=é",
    "site=z",
    " ",
    "",
    "plain",
]
EXTRA_COLUMNS = {
    "Batch": "007",
    'Sheet "no.", b': " a=\r ",
    "wave ": None,
    "extras": "x",
}


def write_edge_case_publication(output_dir: Path, seed: int) -> str:
    """Write all input tables as Parquet files and return the directory path."""
    rng = random.Random(seed)
    results = _generate_results(rng)
    listings = _generate_listings(rng)
    write_parquet(output_dir / "survey_results.parquet", results, schema.RESULTS_SCHEMA)
    write_parquet(
        output_dir / "survey_taxonomy.parquet", listings, schema.TAXONOMY_SCHEMA
    )
    write_parquet(
        output_dir / "result_revisions.parquet",
        _generate_revisions(rng, results),
        schema.REVISIONS_SCHEMA,
    )
    write_parquet(
        output_dir / "results_csv_lines.parquet",
        _generate_result_lines(rng),
        schema.CSV_LINES_SCHEMA,
    )
    write_parquet(
        output_dir / "taxonomy_csv_files.parquet",
        _generate_taxonomy_files(rng),
        schema.CSV_FILES_SCHEMA,
    )
    write_parquet(
        output_dir / "census_results.parquet",
        _generate_census(rng),
        schema.RESULTS_SCHEMA,
    )
    write_parquet(
        output_dir / "mixed_results_csv_lines.parquet",
        _generate_mixed_result_lines(rng),
        schema.CSV_LINES_SCHEMA,
    )
    write_parquet(
        output_dir / "mixed_taxonomy_csv_files.parquet",
        _generate_mixed_taxonomy_files(rng),
        schema.CSV_FILES_SCHEMA,
    )
    return str(output_dir)


def _generate_measures(rng: random.Random) -> Record:
    answers = [rng.choice([0, 5, 15, 20, 20, 25, 25]) for _ in range(4)]
    measures = {
        "answers": [*answers, 100 - sum(answers)],
        "score100": rng.choice([40, 45, 50, 55, 60, 61, 90]),
        "n_responses": rng.choice([10, 30, 50, 250_000]),
        "agree": rng.choice([40.5, 41.5, 67.6, 9999.4, 12.0, 12.0, 12.0, 12.0]),
    }
    if rng.random() < 0.15:
        measures[rng.choice(schema.MEASURE_COLUMNS)] = rng.choice(
            [None, 9999, -3, 0, 104, INT32_MAX]
        )
    if measures["score100"] == INT32_MAX or rng.random() < 0.02:
        measures["score100"] = rng.choice([None, 9999, -20, 700])
    return measures


def _generate_results(rng: random.Random) -> list[Record]:
    groups = [(org1, 0, None) for org1 in (0, 1, 2, -4)] + [
        (0, 9, None),
        (2**40, 1, None),
    ]
    groups += [
        (org1, org2, None)
        for org1, n_units in ((1, 9), (2, 5), (3, 2))
        for org2 in range(1, n_units + 1)
    ]
    groups += [(0, 0, segment) for segment in SEGMENTS] + [
        (1, 2, segment) for segment in SEGMENTS[:3]
    ]
    rows = []
    for org1, org2, segment in groups:
        for item in ITEMS if org2 % 4 < 3 else ITEMS[:5]:
            for wave in WAVES:
                cell = {
                    "item": item,
                    "wave": wave,
                    "org1": org1,
                    "org2": org2,
                    "segment": segment,
                }
                n_versions = rng.choices([0, 1, 2, 3], [1, 96, 2, 1])[0]
                rows += [
                    result(**cell, **_generate_measures(rng)) for _ in range(n_versions)
                ]
    for row in rows:
        row["org_name"] = rng.choice([None, 'The "North", Yard', "Ørland\\"])
        if row["item"] == "J":
            row["score100"] = 70
    # Skew the data so that a third of all rows are duplicates of a single row.
    rows += rng.sample(rows, 20) + [rows[len(rows) // 3]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_listings(rng: random.Random) -> list[Record]:
    rows = [listing("Unused"), listing("A", 9, org1="0"), listing("a", 9, segment=" ")]
    for position, item in enumerate(item for item in ITEMS if item not in ("a", "A ")):
        for _ in range(rng.choice([1, 1, 3])):
            row = listing(
                item,
                position % 5 + 1,
                position % 5 // 3 + 1,
                subtheme=f"Topic {position % 5 % 4}",
            )
            row["item_text"] = rng.choice(
                ['Say "so",\r\nor not\\', "Café\n" * 30, " spaced "]
            )
            if rng.random() < 0.35:
                row[rng.choice(["item_text", *schema.SUBTHEME_LABEL_COLUMNS])] = None
            rows.append(row)
    return rows


def _generate_revisions(rng: random.Random, results: list[Record]) -> list[Record]:
    cells = [
        {name: row[name] for name in schema.CELL_KEYS}
        for row in rng.sample(results, 120)
    ]
    cells += [{**cell, "org2": 77} for cell in cells[:5]]
    hours = [-0.1, 0, 5, 23.9, 24]
    rows = [
        make_revision(
            revision_id,
            rng.choice(hours),
            rng.random() < 0.2,
            **rng.choice(cells),
            **_generate_measures(rng),
        )
        for revision_id in range(300)
    ]
    return rows + rng.sample(rows, 30)


def _generate_result_lines(rng: random.Random) -> list[tuple]:
    # CSV can't distinguish an empty segment from null, so these rows would duplicate the whole-population rows.
    rows = [row for row in _generate_results(rng) if row["segment"] != ""]
    rows += [result(item, None, score100=None) for item in ITEMS[:4]] + [result(None)]
    for row in rng.sample(rows, 40):
        rows.append({**row, rng.choice(schema.CELL_KEYS): None})
        rows.append(
            {
                **row,
                rng.choice(schema.MEASURE_COLUMNS): rng.choice(
                    ["x", "12f", "NaN", "1e999", "9" * 400]
                ),
            }
        )
    header, *lines = format_csv_lines(rows)
    lines += [
        "",
        "  ",
        header,
        "," * 21,
        lines[0] + ",",
        lines[1][:30],
        '2019,"A' + "," * 20,
    ]
    rng.shuffle(lines)
    files = {
        7: ["\N{BYTE ORDER MARK}" + header, *lines[:50]],
        3: [header, *lines[50:]],
        9: [header],
    }
    return [
        (file_id, line_number, line)
        for file_id, file_lines in files.items()
        for line_number, line in enumerate(file_lines, 1)
    ]


def _generate_taxonomy_files(rng: random.Random) -> list[tuple]:
    header, *records = (
        line.encode("latin-1", "replace")
        for line in format_csv_lines(_generate_listings(rng), schema.TAXONOMY_SCHEMA)
    )
    first_file = b"\xef\xbb\xbf" + b"\r\n".join([header, *records[:9], b"", b""])
    return [
        (1, first_file),
        (2, b"\n".join([header, *records[9:]])),
        (3, header),
        (4, b""),
    ]


def _generate_census(rng: random.Random) -> list[Record]:
    rows = []
    for org1, item, org2 in product(range(12), ITEMS[-8:], range(5)):
        response_counts = [
            None,
            9999,
            0,
            -2,
            INT32_MAX,
            *(range(3, 25) if org2 == 0 else [1, 2, 2, 3, 5, 8] * 3),
        ]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            measures = {
                "n_responses": rng.choice(response_counts),
                "score100": rng.choice([None, 9999, 0, 40, 55, 70, 104]),
            }
            rows.append(
                result(
                    item,
                    org1=org1,
                    org2=org2,
                    segment=rng.choice([None] * 9 + [" "]),
                    **measures,
                )
            )
    return rows


def _generate_shuffled_layout(rng: random.Random, columns: list[str]) -> list[str]:
    layout = [
        name
        for name in columns
        if name not in schema.OPTIONAL_COLUMNS or rng.random() < 0.5
    ]
    layout += rng.sample(list(EXTRA_COLUMNS), rng.randrange(4))
    return rng.sample(layout, len(layout))


def _generate_mixed_result_lines(rng: random.Random) -> list[tuple]:
    rows = [
        row | EXTRA_COLUMNS for row in _generate_results(rng) if row["segment"] != ""
    ]
    numbered_lines = []
    for file_id in range(6):
        invalid_row = result(
            **{rng.choice(schema.MEASURE_COLUMNS): rng.choice(["x", "12f", "9" * 400])}
        )
        header, *lines = format_csv_lines(
            [*rows[file_id::6], invalid_row],
            _generate_shuffled_layout(rng, schema.RESULTS_SCHEMA.names),
        )
        first_line = rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(
            [header, header.lower()]
        )
        numbered_lines += [
            (file_id, *line)
            for line in enumerate(
                [first_line, "", header, lines[0] + ",", "1,2", *lines], 1
            )
        ]
    return numbered_lines


def _generate_mixed_taxonomy_files(rng: random.Random) -> list[tuple]:
    rows = [row | EXTRA_COLUMNS for row in _generate_listings(rng)]
    files = (
        format_csv_lines(
            rows[file_id::3],
            _generate_shuffled_layout(rng, schema.TAXONOMY_SCHEMA.names),
        )
        for file_id in range(3)
    )
    return list(
        enumerate("\r\n".join(lines).encode("latin-1", "replace") for lines in files)
    )
