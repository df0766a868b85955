WITH r AS (
  SELECT line_no, strptime(report_time, '%Y-%m-%dT%H:%M:%S') AS observed_at,
    CASE WHEN regexp_matches(trim(hourly_dry_bulb_temp), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         THEN trim(hourly_dry_bulb_temp)::DOUBLE END AS t,
    coalesce(CASE WHEN regexp_matches(trim(hourly_wind_speed), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                  THEN trim(hourly_wind_speed)::DOUBLE END, 0.0) AS wind,
    coalesce(CASE WHEN regexp_matches(trim(hourly_precip), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
                  THEN trim(hourly_precip)::DOUBLE END, 0.0) AS precip
  FROM weather_reports
  WHERE hourly_dry_bulb_temp IS NOT NULL AND trim(hourly_dry_bulb_temp) <> '')
SELECT line_no, observed_at,
       last_value(t IGNORE NULLS) OVER (ORDER BY observed_at, line_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp,
       wind, precip, CASE WHEN precip > 0.01 THEN 'Wet' ELSE 'Dry' END AS precip_flag
FROM r
