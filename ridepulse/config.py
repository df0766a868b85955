"""Domain constants used as defaults throughout the library."""

from __future__ import annotations

# Downtown anchor: the census tract and community area used for distances and bearings.
ANCHOR_TRACT = "17031839100"
ANCHOR_AREA = 8

# Airport census tracts (pickups) and community areas (either end).
AIRPORT_TRACTS = ("17031980000", "17031980100")
AIRPORT_AREAS = (56, 64, 76)

# Federal holidays of 2018 and 2019, in date order.
HOLIDAYS = (
    "2018-01-01", "2018-01-15", "2018-02-19", "2018-05-28", "2018-07-04",
    "2018-09-03", "2018-10-08", "2018-11-12", "2018-11-22", "2018-12-25",
    "2019-01-01", "2019-01-21", "2019-02-18", "2019-05-27", "2019-07-04",
    "2019-09-02", "2019-10-14", "2019-11-11", "2019-11-28", "2019-12-25",
)

# Hourly precipitation (inches) above which an hour counts as wet.
WET_THRESHOLD = 0.01
# Daily precipitation at or above which a day counts as heavy rain.
HEAVY_RAIN_THRESHOLD = 0.1

# Longitude and latitude in degrees, as boundaries come.
WGS84_EPSG = 4326
# Projections: UTM zone 16N on GRS80 for measuring, spherical Web Mercator for maps.
UTM16N_EPSG = 26916
WEB_MERCATOR_EPSG = 3857

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000
