"""What a dimension is: its business key, its tracked columns and its validity columns.

Every operator in the package takes a :class:`DimensionSpec`, so the same code keeps
the history of any table. The member dimension of the review site is defined here as
the standard example and as the default used by the member jobs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Validity end that marks the active version of a key.
OPEN_END = dt.date(2099, 12, 31)


@dataclass(frozen=True)
class DimensionSpec:
    """Business key, tracked columns and validity columns of a Type 2 dimension.

    ``tracked`` columns open a new version when they change; every other attribute
    keeps the value it had when the version opened. ``eff_col`` and ``exp_col`` hold
    the validity interval, inclusive at both ends; ``open_end`` marks the active one.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    eff_col: str = "eff_dt"
    exp_col: str = "exp_dt"
    open_end: dt.date = OPEN_END

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a dimension needs at least one key column")
        overlap = set(self.keys) & set(self.tracked)
        if overlap:
            raise ValueError(f"key columns cannot be tracked: {sorted(overlap)}")

    def with_tracked(self, tracked) -> "DimensionSpec":
        return DimensionSpec(tuple(self.keys), tuple(tracked), self.eff_col, self.exp_col, self.open_end)


# The 22 member columns, in the order the member tables store them.
MEMBER_COLUMNS = (
    "user_id", "name", "review_count", "yelping_since", "friends", "useful", "funny",
    "cool", "fans", "elite", "average_stars", "compliment_hot", "compliment_more",
    "compliment_profile", "compliment_cute", "compliment_list", "compliment_note",
    "compliment_plain", "compliment_cool", "compliment_funny", "compliment_writer",
    "compliment_photos",
)

# Tracked member columns of the Parquet monthly run: counters and rating, without
# compliment_note and compliment_plain.
MEMBER_TRACKED = (
    "review_count", "useful", "funny", "cool", "fans", "average_stars",
    "compliment_hot", "compliment_more", "compliment_profile", "compliment_cute",
    "compliment_list", "compliment_cool", "compliment_funny", "compliment_writer",
    "compliment_photos",
)

# Tracked member columns of the catalog-table monthly run: the list above plus
# compliment_note and compliment_plain.
MEMBER_TRACKED_TABLE = MEMBER_TRACKED + ("compliment_note", "compliment_plain")

# Member columns that never open a version under MEMBER_TRACKED.
MEMBER_UNTRACKED = ("name", "yelping_since", "friends", "elite", "compliment_note", "compliment_plain")

MEMBER_SPEC = DimensionSpec(keys=("user_id",), tracked=MEMBER_TRACKED)
MEMBER_TABLE_SPEC = DimensionSpec(keys=("user_id",), tracked=MEMBER_TRACKED_TABLE)

# Column of the snapshot date a version came from, and of the load time of a row.
SNAPSHOT_DATE = "snapshot_date"
LOADED_AT = "loaded_at"

# History columns in stored order: members, then snapshot date and validity.
MEMBER_HISTORY_COLUMNS = MEMBER_COLUMNS + (SNAPSHOT_DATE, "eff_dt", "exp_dt")

# Catalog-table layout of the member history: no friends, rating as float, the
# snapshot date kept last as proc_dt.
MEMBER_TABLE_COLUMNS = tuple(c for c in MEMBER_COLUMNS if c != "friends") + ("eff_dt", "exp_dt", "proc_dt")
MEMBER_TABLE_TYPES = {"average_stars": "float", "yelping_since": "date", "eff_dt": "date",
                      "exp_dt": "date", "proc_dt": "date"}

# Overrides that derive the monthly member snapshots from the base extract; each
# applies to every row of the base.
MEMBER_SNAPSHOT_OVERRIDES = {
    "2018-07-31": {},
    "2018-08-31": {"average_stars": 4.5, "fans": 10, "elite": "2015,2016,2017"},
    "2018-09-30": {"average_stars": 3.5, "fans": 20, "elite": "2015,2016,2018", "useful": 3000},
    "2018-10-31": {"average_stars": 4.0, "fans": 40, "elite": "2015,2017,2018"},
}
