"""DataFrame-to-DataFrame operators of a Type 2 dimension history."""

from dimhistory.operators.changes import (
    changed_or_deleted, diff, merge, merge_counts, new_or_changed, unchanged,
)
from dimhistory.operators.replay import replay, replay_counts
from dimhistory.operators.snapshots import (
    clean_snapshot, conform, derive, key_summary, snapshot_quarantine, stamp,
)
from dimhistory.operators.versions import (
    active, assemble, close_versions, expired, key_history, open_versions,
)

__all__ = [
    "active", "assemble", "changed_or_deleted", "clean_snapshot", "close_versions", "conform",
    "derive", "diff", "expired", "key_history", "key_summary", "merge", "merge_counts",
    "new_or_changed", "open_versions", "replay", "replay_counts", "snapshot_quarantine", "stamp",
    "unchanged",
]
