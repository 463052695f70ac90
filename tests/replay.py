"""A literal run-by-run replay of the incremental loads in DuckDB, for checking the
closed forms: one run per load time, high-water marks read from the stored tables,
merges as delete-then-insert. Slow but obviously faithful; use it on small data."""

from __future__ import annotations
SOURCE_OF = {"events_raw": "events", "groups_raw": "groups", "users_raw": "users", "venues_raw": "venues"}
FLOOR = "TIMESTAMP '1900-01-01 00:00:00'"


def _t(name: str) -> str:
    return f"t_{name}"
