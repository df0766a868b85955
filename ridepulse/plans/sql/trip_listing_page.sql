WITH {valid_trips}
SELECT row_number() OVER (ORDER BY ts, trip_id)::BIGINT AS position, trip_id, ts AS trip_start, pu_zone, fare
FROM valid ORDER BY ts, trip_id LIMIT 100
