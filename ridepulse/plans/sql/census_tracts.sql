WITH rows AS (
  SELECT fetch_id, fetched_at, reply[1] AS header, unnest(reply[2:]) AS rec FROM census_reply),
f AS (
  SELECT fetch_id, fetched_at,
    trim(rec[list_position(header, 'state')]) || trim(rec[list_position(header, 'county')])
      || trim(rec[list_position(header, 'tract')]) AS zone,
    CASE WHEN regexp_matches(trim(rec[list_position(header, 'B19013_001E')]), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
         THEN trim(rec[list_position(header, 'B19013_001E')])::DOUBLE END AS inc,
    CASE WHEN regexp_matches(trim(rec[list_position(header, 'B01003_001E')]), '^[-+]?[0-9]+$')
         THEN trim(rec[list_position(header, 'B01003_001E')])::BIGINT END AS population,
    rec[list_position(header, 'NAME')] AS name
  FROM rows)
SELECT zone, CASE WHEN inc > 0 THEN inc END AS median_income, population, name
FROM f WHERE zone IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone ORDER BY fetched_at DESC, fetch_id DESC) = 1
