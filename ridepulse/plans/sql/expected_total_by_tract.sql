WITH {valid_trips},
t AS (SELECT pu_zone AS zone, count(*) AS n, avg(trip_total) AS mean, stddev_pop(trip_total) AS sd,
             quantile_cont(trip_total, 0.15) AS q15, quantile_cont(trip_total, 0.85) AS q85
      FROM valid WHERE pu_zone IS NOT NULL AND trip_total IS NOT NULL GROUP BY 1)
SELECT zone, n, mean, sd, mean - 1.959964 * sd / sqrt(n) AS lo, mean + 1.959964 * sd / sqrt(n) AS hi, q15, q85 FROM t
