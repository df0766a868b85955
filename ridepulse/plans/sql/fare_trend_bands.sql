WITH {valid_trips},
t AS (SELECT pu_zone, fare, trip_miles, tip, trip_seconds / 60 AS minutes FROM valid WHERE trips_pooled = 1),
grouped AS (SELECT 'all' AS zone, * FROM t UNION ALL SELECT pu_zone, * FROM t WHERE pu_zone IS NOT NULL),
pairs AS (
  SELECT zone, 'fare_miles' AS fit, fare AS y, trip_miles AS u, trip_miles AS x FROM grouped
  UNION ALL SELECT zone, 'fare_minutes', fare, minutes, minutes FROM grouped
  UNION ALL SELECT zone, 'tip_fare', tip, fare, fare FROM grouped WHERE tip > 0
  UNION ALL SELECT zone, 'tipratio_logminutes', tip / fare, ln(minutes), minutes FROM grouped WHERE tip > 0 AND minutes > 0),
lines AS (
  SELECT zone, fit, count(*) AS n, avg(u) AS m, avg(y) AS my, regr_slope(y, u) AS b, regr_sxx(y, u) AS s,
         min(x) AS first, max(x) AS last
  FROM pairs WHERE y IS NOT NULL AND u IS NOT NULL GROUP BY ALL HAVING count(*) > 2 AND min(u) < max(u)),
residuals AS (
  SELECT zone, fit, sqrt(sum((y - my - b * (u - m)) ** 2) / (any_value(n) - 2)) AS sd
  FROM pairs JOIN lines USING (zone, fit) WHERE y IS NOT NULL AND u IS NOT NULL GROUP BY ALL),
grid AS (
  SELECT *, first + (last - first) * point / 99 AS x FROM lines JOIN residuals USING (zone, fit), range(100) AS r(point)),
offsets AS (SELECT *, CASE WHEN fit = 'tipratio_logminutes' THEN ln(x) ELSE x END - m AS off FROM grid)
SELECT zone, fit, point::INT AS point, n, x, my + b * off AS y,
       my + b * off - 1.959964 * sd * sqrt(1 / n + off * off / s) AS lo,
       my + b * off + 1.959964 * sd * sqrt(1 / n + off * off / s) AS hi
FROM offsets
