WITH {valid_trips}
SELECT trip_id, ts AS trip_start, pu_zone, fare, trip_miles, trip_total
FROM valid
WHERE ('0x' || substr(md5('42:' || trip_id), 1, 8))::BIGINT / 4294967296.0 < 0.05
