-- Over the dense panel: every tract with a ride by every hour with a ride anywhere,
-- zero-filled, kept where the hour has snapped weather.
WITH {valid_trips},
wx AS ({weather_hourly}),
rides AS (
  SELECT pu_zone AS zone, date_trunc('hour', ts) AS hour_start, count(*) AS n
  FROM valid WHERE pu_zone IS NOT NULL GROUP BY 1, 2),
grid AS (
  SELECT z.zone, h.hour_start
  FROM (SELECT DISTINCT zone FROM rides) z, (SELECT DISTINCT hour_start FROM rides) h),
panel AS (
  SELECT g.zone, isodow(g.hour_start) - 1 AS dow, hour(g.hour_start) AS hour,
         coalesce(r.n, 0)::DOUBLE AS rides, wx.precip_flag = 'Wet' AS wet
  FROM grid g JOIN wx ON g.hour_start = wx.hour_start
  LEFT JOIN rides r ON r.zone = g.zone AND r.hour_start = g.hour_start),
cells AS (
  SELECT zone, dow, hour, count(*) FILTER (WHERE wet) AS nw, count(*) FILTER (WHERE NOT wet) AS nd,
         avg(rides) FILTER (WHERE wet) AS wm, avg(rides) FILTER (WHERE NOT wet) AS dm
  FROM panel GROUP BY 1, 2, 3),
t AS (
  SELECT zone, coalesce(sum(nw) FILTER (WHERE wm IS NOT NULL AND dm IS NOT NULL), 0)::BIGINT AS wet_hours,
         coalesce(sum(nd) FILTER (WHERE wm IS NOT NULL AND dm IS NOT NULL), 0)::BIGINT AS dry_hours,
         count(*) FILTER (WHERE wm IS NOT NULL AND dm IS NOT NULL)::BIGINT AS cells,
         avg(wm) FILTER (WHERE wm IS NOT NULL AND dm IS NOT NULL) AS wet_mean,
         avg(dm) FILTER (WHERE wm IS NOT NULL AND dm IS NOT NULL) AS dry_mean
  FROM cells GROUP BY 1)
SELECT *, CASE WHEN dry_mean <> 0 THEN wet_mean / dry_mean END AS lift FROM t
