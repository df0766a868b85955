WITH {valid_trips},
d AS ({weather_daily}),
c AS (SELECT ts::DATE AS day, count(*)::BIGINT AS num_rides FROM valid GROUP BY 1)
SELECT c.day, c.num_rides, d.daily_temp, d.daily_precip, d.precip_flag, d.daily_precip >= 0.1 AS heavy_rain
FROM c LEFT JOIN d ON c.day = d.day
