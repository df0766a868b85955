-- Valid trips: parsable start in either text form, fare > 0, trip_miles > 0, one row per trip_id.
parsed AS (
  SELECT *,
    coalesce(try_strptime(trim(trip_start), '%m/%d/%Y %I:%M:%S %p'),
             try_strptime(trim(trip_start), '%Y-%m-%dT%H:%M:%S.%g'),
             try_strptime(trim(trip_start), '%Y-%m-%dT%H:%M:%S')) AS ts,
    CASE WHEN regexp_matches(trim(pu_tract), '^[0-9]+(\.0*)?$')
         THEN regexp_extract(trim(pu_tract), '^([0-9]+)', 1) END AS pu_zone,
    CASE WHEN regexp_matches(trim(do_tract), '^[0-9]+(\.0*)?$')
         THEN regexp_extract(trim(do_tract), '^([0-9]+)', 1) END AS do_zone
  FROM trip_records
),
valid AS (
  SELECT DISTINCT ON (trip_id) * FROM parsed
  WHERE ts IS NOT NULL AND fare > 0 AND trip_miles > 0
)
