WITH {valid_trips},
pu AS (SELECT pu_zone AS zone, count(*) AS n FROM valid WHERE pu_zone IS NOT NULL GROUP BY 1),
dro AS (SELECT do_zone AS zone, count(*) AS n FROM valid WHERE do_zone IS NOT NULL GROUP BY 1)
SELECT coalesce(pu.zone, dro.zone) AS zone, coalesce(pu.n, 0)::BIGINT AS pickups,
       coalesce(dro.n, 0)::BIGINT AS dropoffs, (coalesce(pu.n, 0) - coalesce(dro.n, 0))::BIGINT AS net
FROM pu FULL OUTER JOIN dro ON pu.zone = dro.zone
