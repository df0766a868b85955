WITH {valid_trips},
bands(band, band_order, lo, hi) AS (VALUES
  ('None', 1, 0.0, 0.001), ('0-5%', 2, 0.001, 0.05), ('5-10%', 3, 0.05, 0.1), ('10-20%', 4, 0.1, 0.2),
  ('20-50%', 5, 0.2, 0.5), ('50-100%', 6, 0.5, 1.0), ('>100%', 7, 1.0, 1000.0))
SELECT b.band, b.band_order::INT AS band_order, count(v.trip_id)::BIGINT AS trips
FROM bands b LEFT JOIN valid v ON v.tip / v.fare >= b.lo AND v.tip / v.fare < b.hi
GROUP BY 1, 2
