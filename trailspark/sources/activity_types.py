"""Activity type reference data: which types load by default, rest speeds.

The activity type table is tiny and fixed, so its few rows become literals
in the plan (a CASE expression, a list of file suffixes) instead of a join.  Its size is
checked before it is brought to the driver; a table beyond the bound is
rejected rather than silently collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Upper bound on reference rows turned into plan literals.
MAX_REFERENCE_ROWS = 10_000

# Types loaded when none are requested, and their rest speeds in km/h,
# used when no reference table is given.
DEFAULT_TYPES = ("Ride", "Run", "NordicSki")
DEFAULT_REST_SPEEDS = {"Ride": 3.0}


@dataclass(frozen=True)
class ActivityTypes:
    default_types: tuple[str, ...] = DEFAULT_TYPES
    rest_speeds: dict[str, float] = field(default_factory=lambda: dict(DEFAULT_REST_SPEEDS))

    @classmethod
    def from_table(cls, table: DataFrame) -> "ActivityTypes":
        rows = table.select("activity_type", "loaded_by_default", "rest_speed_kmh").limit(MAX_REFERENCE_ROWS + 1).collect()
        if len(rows) > MAX_REFERENCE_ROWS:
            raise ValueError(f"activity type table has more than {MAX_REFERENCE_ROWS} rows")
        defaults = tuple(sorted(r["activity_type"] for r in rows if r["loaded_by_default"]))
        speeds = {r["activity_type"]: float(r["rest_speed_kmh"]) for r in rows if r["rest_speed_kmh"] is not None}
        return cls(default_types=defaults, rest_speeds=speeds)
