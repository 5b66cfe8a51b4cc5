"""Per-key sync actions and their row count metrics."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

ACTION = "action"

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"
# The source has conflicting rows for the key, so the target is left unchanged.
CONFLICT = "conflict"
# The source row has a null in its key and can't be matched.
NULL_KEY = "null_key"


@dataclass(frozen=True)
class ActionCounts:
    """The number of keys per action."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    unchanged: int = 0
    conflicts: int = 0
    null_keys: int = 0


class ActionCounter:
    """Counts classified rows by action during the write, avoiding a second pass.

    Write `rows` exactly once, with no intervening shuffle: Spark counts retried tasks only once in
    the write stage, but may double-count them in earlier stages.
    """

    _ACTIONS = (INSERT, UPDATE, DELETE, UNCHANGED, CONFLICT, NULL_KEY)

    def __init__(self, classified: DataFrame) -> None:
        self._classified = classified
        self._observation = Observation()
        counts = (
            F.count_if(F.col(ACTION) == action).alias(action)
            for action in self._ACTIONS
        )
        self.rows = classified.observe(self._observation, *counts)

    def counts(self, wait_seconds: float = 120) -> ActionCounts:
        """Return the action counts for the completed write.

        Spark reports observed metrics through an event queue that drops events when full. If they
        don't arrive within `wait_seconds`, the rows are reclassified and counted.
        """
        metrics: dict[str, int] = {}
        metrics_thread = threading.Thread(
            target=lambda: metrics.update(self._observation.get)
        )
        metrics_thread.daemon = True
        metrics_thread.start()
        metrics_thread.join(wait_seconds)
        action_counts = metrics or dict(
            self._classified.groupBy(ACTION).count().collect()
        )
        return ActionCounts(*(action_counts.get(action, 0) for action in self._ACTIONS))
