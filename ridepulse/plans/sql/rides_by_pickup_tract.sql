WITH {valid_trips}
SELECT pu_zone AS zone, count(*)::BIGINT AS num_rides FROM valid WHERE pu_zone IS NOT NULL GROUP BY 1
