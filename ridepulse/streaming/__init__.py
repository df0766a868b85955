"""Structured Streaming jobs: trip ingest, hourly demand, page upserts and weather cleaning.

Each job reads its source as a file stream, processes micro-batches with
``foreachBatch`` and keeps its progress in a checkpoint in the shared folder.
Batch outputs are written as partitions keyed by the batch id and replaced on
replay, so a restart after a failure neither loses nor duplicates rows.
"""

from ridepulse.streaming.jobs import (streaming_hourly_demand, streaming_page_upserts,
                                      streaming_trip_ingest, streaming_weather_clean)

__all__ = ["streaming_trip_ingest", "streaming_hourly_demand", "streaming_page_upserts",
           "streaming_weather_clean"]
