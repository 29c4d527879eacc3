"""Detect stale tables using only the lineage metadata in the output directory.

A table's commit metadata records the write id of each input it was built from. Replacing an input therefore
invalidates all downstream tables without modifying their files.
"""

from __future__ import annotations

from collections.abc import Iterable

from wavetally.sources.store import MissingTableError, TableStore


def get_input_versions(
    store: TableStore, input_tables: Iterable[str]
) -> dict[str, str | None]:
    """Return each input table's write id, to be recorded under ``inputs`` in a derived table's commit metadata."""
    commits = {name: store.receipt(name) for name in input_tables}
    return {name: commit and commit.write_id for name, commit in commits.items()}


def find_current_tables(store: TableStore) -> set[str]:
    """Return the tables that are fully written and built from inputs that are themselves up to date."""
    commits = store.receipts()

    def is_current(name: str, write_id: str) -> bool:
        commit = commits.get(name)
        if commit is None or commit.write_id != write_id:
            return False
        return all(
            is_current(*input_version)
            for input_version in commit.notes.get("inputs", {}).items()
        )

    return {
        name for name, commit in commits.items() if is_current(name, commit.write_id)
    }


def require_current(store: TableStore, tables: Iterable[str]) -> None:
    """Raise ``MissingTableError`` listing any of ``tables`` that are missing, incomplete or stale."""
    missing_or_stale = sorted(set(tables) - find_current_tables(store))
    if missing_or_stale:
        raise MissingTableError(
            f"Missing or out of date in {store.folder}: {', '.join(missing_or_stale)}; run a build"
        )
