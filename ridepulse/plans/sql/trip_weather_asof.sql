WITH {valid_trips},
w AS ({weather_reports_clean}),
w1 AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY observed_at ORDER BY line_no DESC) = 1)
SELECT v.trip_id, v.ts AS trip_start, w1.line_no, w1.observed_at, w1.temp, w1.precip, w1.precip_flag
FROM valid v ASOF LEFT JOIN w1 ON v.ts >= w1.observed_at
