"""Feature tables persisted per observation window for reuse in training and scoring."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from churnloom.config import ObservationWindow
from churnloom.features.table import build_features
from churnloom.session import run_concurrently
from churnloom.sources.folders import Folder
from churnloom.sources.scratch import stage
from churnloom.sources.stored_table import VersionedTable
from churnloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureStore:
    """A persisted feature table partitioned by `window_stop`. Writes overwrite entire partitions."""

    warehouse: Warehouse
    folder: Folder

    def rebuild(self, windows: Sequence[ObservationWindow]) -> DataFrame:
        """Build features for the given windows in one warehouse scan, write them and read them back."""
        features = build_features(self.warehouse, windows)
        if len(windows) > 1:
            features = stage(features)
        run_concurrently(
            self.folder.spark,
            [partial(self._store, features, window) for window in windows],
        )
        return self.read(windows)

    def backfill(self, windows: Sequence[ObservationWindow]) -> DataFrame:
        """Return features for the given windows, building only the missing partitions."""
        missing = [window for window in windows if not self.has(window)]
        log.info("Building %d of %d windows", len(missing), len(windows))
        if missing:
            self.rebuild(missing)
        return self.read(windows)

    def has(self, window: ObservationWindow) -> bool:
        """Return whether a stored window matches both the start and end dates of `window`."""
        return self._table(window).progress == window.start.isoformat()

    def read(self, windows: Sequence[ObservationWindow]) -> DataFrame:
        """Read the stored features for the given windows."""
        return reduce(
            DataFrame.unionByName, (self._table(window).read() for window in windows)
        )

    def _store(self, features: DataFrame, window: ObservationWindow) -> None:
        partition_df = features.filter(col("window_stop") == window.stop)
        self._table(window).replace(partition_df, progress=window.start.isoformat())

    def _table(self, window: ObservationWindow) -> VersionedTable:
        return VersionedTable(self.folder.partition(window_stop=window.stop))


def load_or_build_features(
    source: Warehouse | FeatureStore, windows: Sequence[ObservationWindow]
) -> DataFrame:
    """Load features from a feature store, backfilling as needed, or build them from a warehouse."""
    if isinstance(source, FeatureStore):
        return source.backfill(windows)
    return build_features(source, windows)
