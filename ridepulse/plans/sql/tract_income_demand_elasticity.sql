WITH {valid_trips},
census AS ({census_tracts}),
days AS (SELECT count(DISTINCT ts::DATE) AS d FROM valid),
per AS (SELECT pu_zone AS zone, count(*) AS rides FROM valid WHERE pu_zone IS NOT NULL GROUP BY 1),
pts AS (
  SELECT ln(per.rides / days.d) AS y, ln(census.median_income) AS x
  FROM per JOIN census ON per.zone = census.zone, days
  WHERE census.median_income > 0),
fit AS (
  SELECT regr_count(y, x) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         regr_r2(y, x) AS r2, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
  FROM pts),
se AS (
  SELECT *, CASE WHEN n > 2 AND sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS se
  FROM fit)
SELECT n::BIGINT AS n, slope AS elasticity, intercept, r2, se,
       slope - 1.959964 * se AS lo, slope + 1.959964 * se AS hi
FROM se
