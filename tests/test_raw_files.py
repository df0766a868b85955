"""Published files read back as the tables they are landed as."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ridepulse.sources import raw_files, tables
from ridepulse.sources.boundaries import parse_geometry
from tests.helpers import assert_same_rows


def test_trips_round_trip_through_csv(spark, sf0001, tmp_path):
    trips = tables.load(spark, sf0001, "trip_records")
    trips.toDF(*[f"Column {i}" for i in range(len(trips.columns))]).write.option("header", True).csv(str(tmp_path / "trips"))
    got = raw_files.read_trips_csv(spark, str(tmp_path / "trips"))
    assert got.schema == trips.schema
    assert_same_rows(got.toPandas(), trips.toPandas(), trips.columns)


def test_weather_keeps_file_order_and_odd_values(spark, tmp_path):
    temps = [str(i) for i in range(200)] + ["31s", "*", ""]
    lines = ["STATION,HourlyDryBulbTemperature,DATE"] + [f"x,{t},2019-01-01T{i % 24:02d}:51:00" for i, t in enumerate(temps)]
    (tmp_path / "weather.csv").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # several tasks read the file
    try:
        rows = raw_files.read_weather_csv(spark, str(tmp_path / "weather.csv")).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["line_no"] for r in rows] == list(range(1, len(temps) + 1))
    assert [r["hourly_dry_bulb_temp"] or "" for r in rows] == temps
    assert rows[1]["report_time"] == "2019-01-01T01:51:00" and rows[1]["hourly_precip"] is None


def test_boundaries_from_geojson(spark, tmp_path):
    square = [[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]
    shapes = [("1", "Polygon", square), ("2", "MultiPolygon", [square, square])]
    features = [{"type": "Feature", "properties": {"geoid10": key, "commarea": "8", "extra": 1},
                 "geometry": {"type": kind, "coordinates": coordinates}} for key, kind, coordinates in shapes]
    (tmp_path / "tracts.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1))
    got = raw_files.read_boundaries(spark, str(tmp_path / "tracts.geojson"))
    assert got.columns == tables.schemas.TRACT_SHAPES.names
    parts = got.select("geoid10", parse_geometry(F.col("geom_type"), F.col("coordinates")).alias("g")).orderBy("geoid10").collect()
    assert [(r["geoid10"], r["g"]) for r in parts] == [("1", [square]), ("2", [square, square])]


def test_quoted_values_and_malformed_lines(spark, tmp_path):
    # Made-up text with everything that a CSV writer must quote.
    texts = ['a, "quoted" word', 'two\nlines', 'a\r\nb', ' blanks ', '"', 'é,', "plain", "\\", '\\"']
    names = tables.schemas.TRIP_RECORDS.names
    quoted = lambda v: '"' + v.replace('"', '""') + '"'
    good = [",".join([quoted(t), "x", "", "60.25", "0.1", *[""] * 12, quoted(t), "", "NaN", '""']) for t in texts]
    bad = [",".join(["id"] * 20), ",".join(["id", *[""] * 21]), ",".join(["id", "", "", "1", "abc", *[""] * 16])]
    (tmp_path / "csv").mkdir()
    for i, lines in enumerate((good, bad)):
        (tmp_path / "csv" / f"{i}.csv").write_text("\n".join([",".join(names), *lines]) + "\n", newline="")
    trips, rejects = raw_files.load_trips_csv(spark, str(tmp_path / "csv"), str(tmp_path / "table"))
    rows = trips.collect()
    assert trips.schema == tables.schemas.TRIP_RECORDS
    assert sorted((r.trip_id, r.pu_wkt) for r in rows) == sorted((t, t) for t in texts)
    assert {(r.trip_end, r.trip_seconds, r.trip_miles, r.do_lon, r.do_wkt) for r in rows} == {(None, 60.25, 0.1, None, None)}
    assert sorted(r.line for r in rejects.collect()) == sorted(bad)


def test_reports_that_span_lines(spark, tmp_path):
    remarks = ["one", '"two\nlines, and a ""quote"""', "", '"\n\n"', "last"]
    lines = ["REM,DATE,HourlyPrecipitation"] + [f"{r},2019-01-01T{i:02d}:51:00,T" for i, r in enumerate(remarks)]
    (tmp_path / "weather.csv").write_text("\n".join(lines))
    rows = raw_files.read_weather_csv(spark, str(tmp_path / "weather.csv")).orderBy("line_no").collect()
    assert [(r.line_no, r.report_time[11:13]) for r in rows] == [(i + 1, f"{i:02d}") for i in range(5)]
    assert [r.remarks for r in rows] == ["one", 'two\nlines, and a "quote"', None, "\n\n", "last"]


def test_layers_keep_every_coordinate(spark, tmp_path):
    ring = [[-87.62312345678901, 41.1], [-87.1, 4.0e1], [0.1 + 0.2, 1e-7], [-87.62312345678901, 41.1]]
    shapes = {"tract": [("17", "Tract 1", "Polygon", [ring, ring[::-1]])], "area": [("8", None, "MultiPolygon", [[ring], [ring]]), ("9", "LOOP", "Polygon", [ring])]}
    for layer, features in shapes.items():
        key, name = raw_files.BOUNDARY_LAYERS[layer]
        found = [{"type": "Feature", "properties": {key: k, name: n, "other": [1]}, "geometry": {"type": t, "coordinates": c}} for k, n, t, c in features]
        (tmp_path / f"{layer}.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": found}))
    got = raw_files.read_boundary_layers(spark, {layer: str(tmp_path / f"{layer}.geojson") for layer in shapes})
    parts = lambda t, c: [c] if t == "Polygon" else c
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        ((layer, k, n, t, parts(t, c)) for layer, features in shapes.items() for k, n, t, c in features), key=str)


def test_only_files_with_line_breaks_in_values_are_read_whole(spark, tmp_path):
    # Made-up trips; a task may read 2,000 bytes.
    line = lambda name: ",".join([name, *[""] * 19, '"a ""b"", c"'])
    files = {"plain": [line(f"p{i}") for i in range(300)], "broken": [line(f'"b{i}\n"') for i in range(300)]}
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join([",".join(tables.schemas.TRIP_RECORDS.names), *lines]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = raw_files.read_trips_csv(spark, str(tmp_path)).select("trip_id", "do_wkt", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.trip_id for r in rows) == sorted([f"p{i}" for i in range(300)] + [f"b{i}\n" for i in range(300)])
    assert {r.do_wkt for r in rows} == {'a "b", c'}
    tasks = {kind: len({r.task for r in rows if r.trip_id[0] == kind}) for kind in "pb"}
    assert tasks["p"] > 3 and tasks["b"] == 1
