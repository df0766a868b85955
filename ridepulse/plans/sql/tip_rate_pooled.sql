WITH {valid_trips}
SELECT coalesce(trips_pooled > 1, false) AS pooled,
       count(*) FILTER (WHERE tip > 0)::BIGINT AS tipped, count(*)::BIGINT AS trips,
       (count(*) FILTER (WHERE tip > 0))::DOUBLE / count(*) AS rate
FROM valid GROUP BY 1
