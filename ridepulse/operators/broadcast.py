"""Broadcast a join side only after proving it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse import config
from ridepulse.session import cut_lineage


def broadcast_if_small(df: DataFrame, max_rows: int = config.BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The side is written once to the shared checkpoint folder and counted there; the count
    proves the bound and the join reads the written rows, so nothing stays cached. Beyond the
    bound the side is left to an ordinary shuffle join.
    """
    written = cut_lineage(df)
    return F.broadcast(written) if written.count() <= max_rows else written
