WITH {valid_trips},
flows AS (
  SELECT pu_zone, do_zone, count(*) AS num_rides, median(trip_total) AS median_total,
         median(trip_seconds / 60) AS median_minutes
  FROM valid WHERE pu_zone IS NOT NULL AND do_zone IS NOT NULL GROUP BY ALL
)
SELECT f.pu_zone, f.do_zone, f.num_rides,
       f.num_rides / sum(f.num_rides) OVER (PARTITION BY f.pu_zone) AS origin_share,
       coalesce(b.num_rides, 0) AS return_rides, f.median_total, f.median_minutes
FROM flows f LEFT JOIN flows b ON b.pu_zone = f.do_zone AND b.do_zone = f.pu_zone
