WITH {valid_trips}
SELECT pu_zone AS zone, avg(trip_total) AS mean_total, count(*)::BIGINT AS num_rides
FROM valid
WHERE pu_zone IS NOT NULL AND isodow(ts) - 1 IN (5, 6) AND hour(ts) BETWEEN 18 AND 22
GROUP BY 1
