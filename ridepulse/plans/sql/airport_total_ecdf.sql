WITH {valid_trips},
a AS (SELECT trip_id, trip_total FROM valid WHERE pu_zone = '17031980000' AND trip_total IS NOT NULL),
r AS (SELECT trip_id, trip_total, row_number() OVER (ORDER BY trip_total, trip_id) AS i,
             count(*) OVER () AS n FROM a)
SELECT trip_id, trip_total, i::BIGINT AS i,
       CASE WHEN n = 1 THEN 0.0 ELSE (i - 1)::DOUBLE / (n - 1) END AS y
FROM r
