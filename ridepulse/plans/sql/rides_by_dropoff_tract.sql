WITH {valid_trips}
SELECT do_zone AS zone, count(*)::BIGINT AS num_rides FROM valid WHERE do_zone IS NOT NULL GROUP BY 1
