"""DataFrame -> DataFrame operators: joins, aggregates, windows, spatial, statistics, models."""
