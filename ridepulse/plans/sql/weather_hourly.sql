WITH c AS ({weather_reports_clean}),
h AS (SELECT *, time_bucket(INTERVAL 1 HOUR, observed_at)
               + CASE WHEN minute(observed_at) * 60 + second(observed_at) > 1800
                        OR (minute(observed_at) * 60 + second(observed_at) = 1800
                            AND hour(observed_at) % 2 = 1)
                      THEN INTERVAL 1 HOUR ELSE INTERVAL 0 HOUR END AS hour_start FROM c)
SELECT hour_start, temp, wind, precip, precip_flag, line_no FROM h
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY observed_at, line_no) = 1
