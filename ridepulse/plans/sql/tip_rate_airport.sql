WITH {valid_trips},
t AS (SELECT coalesce(pu_zone IN ('17031980000', '17031980100'), false) AS airport_pickup,
             hour(ts)::INT AS hour, coalesce(tip > 0, false) AS tipped FROM valid)
SELECT airport_pickup, hour, count(*) FILTER (WHERE tipped)::BIGINT AS tipped, count(*)::BIGINT AS trips,
       (count(*) FILTER (WHERE tipped))::DOUBLE / count(*) AS rate
FROM t GROUP BY 1, 2
UNION ALL
SELECT airport_pickup, NULL::INT, count(*) FILTER (WHERE tipped)::BIGINT, count(*)::BIGINT,
       (count(*) FILTER (WHERE tipped))::DOUBLE / count(*)
FROM t GROUP BY 1
