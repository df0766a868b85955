WITH {valid_trips},
a AS (SELECT trip_total AS v FROM valid WHERE pu_zone = '17031980000' AND trip_total IS NOT NULL)
SELECT count(*)::BIGINT AS n, avg(v) AS mean, stddev_pop(v) AS sd,
       avg(v) - 1.959964 * stddev_pop(v) / sqrt(count(*)) AS lo,
       avg(v) + 1.959964 * stddev_pop(v) / sqrt(count(*)) AS hi
FROM a
