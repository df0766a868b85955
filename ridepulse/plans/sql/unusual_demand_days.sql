WITH {valid_trips},
daily AS ({weather_daily}),
c AS (SELECT pu_zone AS zone, ts::DATE AS day, count(*) AS rides FROM valid GROUP BY ALL),
grid AS (
  SELECT z.zone, d.day, coalesce(c.rides, 0) AS rides
  FROM (SELECT DISTINCT zone FROM c WHERE zone IS NOT NULL) z CROSS JOIN (SELECT DISTINCT day FROM c) d
  LEFT JOIN c ON c.zone = z.zone AND c.day = d.day),
u AS (SELECT *, median(rides) OVER (PARTITION BY zone, dayofweek(day)) AS usual_rides FROM grid),
o AS (SELECT *, median(abs(rides - usual_rides)) OVER (PARTITION BY zone, dayofweek(day)) AS off FROM u),
s AS (SELECT *, (rides - usual_rides) / greatest(1, sqrt(usual_rides), 1.4826 * off) AS score FROM o)
SELECT s.zone, s.day, s.rides, s.usual_rides, s.score,
       s.day IN (DATE '2018-11-12', DATE '2018-11-22', DATE '2018-12-25', DATE '2019-01-01', DATE '2019-01-21',
                 DATE '2019-02-18') AS is_holiday,
       daily.daily_temp, daily.daily_precip
FROM s LEFT JOIN daily ON daily.day = s.day WHERE abs(s.score) > 3.5
