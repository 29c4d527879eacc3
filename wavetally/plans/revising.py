"""Apply revisions incrementally to stored results and scores."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.operators.joins import filter_by_keys
from wavetally.operators.panel import WaveStats, build_item_history, compute_wave_stats
from wavetally.operators.revisions import (
    apply_revisions,
    diff_scores,
    get_latest_revisions,
)
from wavetally.operators.trends import compute_group_subtheme_scores
from wavetally.schema import (
    CELL_KEYS,
    GROUP_KEYS,
    MEASURE_COLUMNS,
    REVISIONS_SCHEMA,
    SUBTHEME_ID_COLUMNS,
)
from wavetally.session import materialize
from wavetally.sources.store import TableStore
from wavetally.sources.versioned import UpsertTable
from wavetally.spec import DEFAULT_SPEC, SurveySpec

logger = logging.getLogger(__name__)


class RevisedResults:
    """Stored results table that revisions are upserted into.

    A revised cell keeps the timestamp and id of its latest revision, and a withdrawn cell is kept as a tombstone.
    Merges are therefore idempotent and order-independent, and an older revision never restores a withdrawn cell.
    """

    def __init__(self, store: TableStore, name: str = "revised_results") -> None:
        self.table = UpsertTable(store, name, CELL_KEYS, group=GROUP_KEYS)

    def publish(self, results_df: DataFrame) -> None:
        """Overwrite the table with the published rows, conformed to the revisions schema."""
        revision_defaults = {
            "revision_id": F.lit(None),
            "revised_at": F.lit(None),
            "withdrawn": F.lit(False),
        }
        self.table.replace(
            results_df.withColumns(revision_defaults).to(REVISIONS_SCHEMA)
        )

    def merge(self, revisions_df: DataFrame) -> None:
        """Insert, update and soft-delete cells in a single upsert that writes only the changed cells."""
        applied_df = self.table.read().where("revision_id IS NOT NULL")
        latest_revisions_df = get_latest_revisions(
            revisions_df.to(REVISIONS_SCHEMA).unionByName(applied_df)
        )
        self.table.upsert(
            latest_revisions_df.join(applied_df, "revision_id", "left_anti")
        )

    def read(self) -> DataFrame:
        """Return the revised results, excluding withdrawn cells. ``revision_id`` is null for unrevised rows."""
        return (
            self.table.read()
            .where("NOT withdrawn")
            .select(*CELL_KEYS, "segment_code", *MEASURE_COLUMNS, "revision_id")
        )


class StoredGroupScores:
    """Stored output of ``compute_group_subtheme_scores``, refreshed incrementally by group."""

    def __init__(
        self,
        store: TableStore,
        items_df: DataFrame,
        spec: SurveySpec = DEFAULT_SPEC,
        name: str = "group_scores",
    ) -> None:
        self.table = UpsertTable(store, name, GROUP_KEYS)
        self._store = store
        self._sizes_name = f"{name}_wave_sizes"
        self._items, self._spec = items_df, spec

    def publish(self, results_df: DataFrame) -> None:
        """Compute and store the scores of all groups in the published results."""
        wave_stats = compute_wave_stats(
            self._store.keep(self._sizes_name, results_df.groupBy("wave").count()),
            self._spec,
        )
        self.table.replace(
            self._score(results_df, wave_stats), {"basis": self._basis(wave_stats)}
        )

    def refresh(self, results_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
        """Update the stored scores to reflect the revisions and return the score changes.

        ``results_df`` must be the rows passed to ``publish``, and ``revisions_df`` must contain all revisions to date.
        A group's scores depend on its own rows, the number of waves, the taxonomy and the spec. Only revised groups
        are recomputed, unless one of the last three has changed, which triggers a full refresh.
        """
        old_scores_df = self.table.read()
        published_df = results_df.select(*CELL_KEYS, "score100")
        revisions_df = revisions_df.select(
            "revision_id", "revised_at", "withdrawn", *published_df.columns
        )
        latest_revisions_df = materialize(get_latest_revisions(revisions_df))
        affected_groups_df = materialize(
            latest_revisions_df.select(*GROUP_KEYS).distinct()
        )
        group_lookup_df = broadcast_if_small(affected_groups_df)
        affected_rows_df = materialize(
            filter_by_keys(published_df, group_lookup_df, "left_semi")
        )
        revised_df = apply_revisions(affected_rows_df, latest_revisions_df)

        count_deltas_df = affected_rows_df.selectExpr("wave", "-1L").union(
            revised_df.selectExpr("wave", "1L")
        )
        wave_counts_df = (
            self._store.read(self._sizes_name)
            .union(count_deltas_df)
            .groupBy("wave")
            .agg(F.sum("count").alias("size"))
        )
        wave_stats = compute_wave_stats(wave_counts_df.where("size > 0"), self._spec)
        fingerprint = self._basis(wave_stats)
        if fingerprint != self.table.notes().get("basis"):
            logger.info(
                "The waves, the taxonomy or the settings have changed, so every group is scored again"
            )
            self.table.replace(
                self._score(
                    apply_revisions(published_df, latest_revisions_df), wave_stats
                ),
                {"basis": fingerprint},
            )
            return diff_scores(old_scores_df, self.table.read())

        new_scores_df = materialize(self._score(revised_df, wave_stats))
        self.table.upsert(new_scores_df, cleared_keys=affected_groups_df)
        return diff_scores(
            filter_by_keys(old_scores_df, group_lookup_df, "left_semi"), new_scores_df
        )

    def _score(self, results_df: DataFrame, wave_stats: WaveStats) -> DataFrame:
        return compute_group_subtheme_scores(
            build_item_history(
                results_df, self._items, wave_stats, GROUP_KEYS, self._spec
            )
        )

    def _basis(self, wave_stats: WaveStats) -> str:
        """Return a fingerprint of everything a group's scores depend on besides its own rows."""
        taxonomy_digest = self._items.select(
            F.bit_xor(F.xxhash64(F.to_json(F.struct("item", *SUBTHEME_ID_COLUMNS))))
        ).first()
        return json.dumps(
            {
                "n_waves": wave_stats.n_waves,
                "taxonomy": taxonomy_digest[0],
                "spec": asdict(self._spec),
            }
        )
