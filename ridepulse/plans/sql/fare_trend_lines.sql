WITH {valid_trips},
t AS (SELECT fare, trip_miles, trip_seconds / 60.0 AS minutes, tip FROM valid),
fits AS (
  SELECT 'fare_miles' AS fit, fare AS y, trip_miles AS x FROM t
  UNION ALL SELECT 'fare_minutes', fare, minutes FROM t
  UNION ALL SELECT 'tip_fare', tip, fare FROM t WHERE tip > 0
  UNION ALL SELECT 'tipratio_logminutes', tip / fare, CASE WHEN minutes > 0 THEN ln(minutes) END
            FROM t WHERE tip > 0)
SELECT fit, regr_count(y, x)::BIGINT AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r2,
       sqrt(greatest(regr_syy(y, x) - regr_sxy(y, x) ^ 2 / regr_sxx(y, x), 0)
            / (regr_count(y, x) - 2) / regr_sxx(y, x)) AS se_slope
FROM fits GROUP BY fit
