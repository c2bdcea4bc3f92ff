"""Joining large read tables to small per-sample lookup tables.

Lookups derived from the sample sheet (templates, modes, known samples) have
one row per sample. They are usually tiny, but the sheet grows with the data,
so a broadcast is chosen only after counting the lookup's rows (a cheap job
over the sheet, never over the reads). Above the bound the join stays a
shuffle join on ``sample_id`` and AQE's skew handling splits a hot sample.

Stating the small side explicitly also keeps the adaptive planner from
picking the *read* side as the broadcast when a small test run makes it look
small, which would funnel all per-read work into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every executor: at ~100 bytes per sample row
# this stays well under the default 8 GB broadcast limit and executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def small_side(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` marked for broadcast when it has at most ``max_rows`` rows."""
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
