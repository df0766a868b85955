WITH {valid_trips},
t AS (SELECT pu_zone AS zone, pu_area AS area, date_trunc('hour', ts) AS hour_start FROM valid),
known AS (SELECT zone, hour_start, count(*) AS rides FROM t WHERE zone IS NOT NULL GROUP BY ALL),
tracts AS (
  SELECT s.geoid10 AS zone, s.commarea::INT AS area, coalesce(sum(k.rides), 0) AS own
  FROM tract_shapes s LEFT JOIN known k ON k.zone = s.geoid10 GROUP BY ALL),
shares AS (
  SELECT zone, area, CASE WHEN sum(own) OVER a > 0 THEN own / sum(own) OVER a ELSE 1 / count(*) OVER a END AS share
  FROM tracts WINDOW a AS (PARTITION BY area)),
parts AS (
  SELECT s.zone, t.hour_start, sum(s.share) AS rides
  FROM t JOIN shares s ON s.area = t.area WHERE t.zone IS NULL GROUP BY ALL)
SELECT zone, hour_start, coalesce(k.rides, 0) AS known_rides, coalesce(p.rides, 0) AS spread_rides,
       coalesce(k.rides, 0) + coalesce(p.rides, 0) AS est_rides
FROM known k FULL JOIN parts p USING (zone, hour_start)
WHERE coalesce(k.rides, 0) + coalesce(p.rides, 0) > 0
