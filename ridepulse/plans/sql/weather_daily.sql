WITH r AS (
  SELECT line_no, strptime(report_time, '%Y-%m-%dT%H:%M:%S') AS observed_at,
    CASE WHEN regexp_matches(trim(daily_avg_dry_bulb_temp), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         THEN trim(daily_avg_dry_bulb_temp)::DOUBLE END AS t,
    CASE WHEN regexp_matches(trim(daily_avg_wind_speed), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         THEN trim(daily_avg_wind_speed)::DOUBLE END AS daily_wind,
    coalesce(CASE WHEN regexp_matches(trim(daily_precip), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                  THEN trim(daily_precip)::DOUBLE END, 0.0) AS daily_precip
  FROM weather_reports
  WHERE daily_avg_dry_bulb_temp IS NOT NULL AND trim(daily_avg_dry_bulb_temp) <> ''),
f AS (SELECT *, last_value(t IGNORE NULLS) OVER (ORDER BY observed_at, line_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS daily_temp FROM r)
SELECT observed_at::DATE AS day, daily_temp, daily_wind, daily_precip,
       CASE WHEN daily_precip > 0.01 THEN 'Wet' ELSE 'Dry' END AS precip_flag
FROM f
QUALIFY row_number() OVER (PARTITION BY observed_at::DATE ORDER BY observed_at, line_no) = 1
