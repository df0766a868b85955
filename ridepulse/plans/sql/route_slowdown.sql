WITH {valid_trips},
t AS (
  SELECT isodow(ts) - 1 AS dow, hour(ts) AS hour, trip_seconds / 60 AS minutes,
         median(trip_seconds / 60) OVER route AS usual, count(*) OVER route AS trips
  FROM valid WHERE pu_zone IS NOT NULL AND do_zone IS NOT NULL AND trip_seconds > 0
  WINDOW route AS (PARTITION BY pu_zone, do_zone))
SELECT dow, hour, count(*) AS num_rides, avg(minutes) AS mean_minutes, avg(usual) AS usual_minutes,
       avg(minutes) / avg(usual) AS slowdown
FROM t WHERE trips > 1 GROUP BY dow, hour
