"""Population operators on small ZIP records built here, including odd ones."""

from __future__ import annotations

import math

from quarry.operators import population as pop


def test_state_centroids_weigh_only_placed_populated_zips(spark):
    zips = spark.createDataFrame([
        ("00001", "A", [-70.0, 40.0], 100, "AA"),
        ("00002", "B", [-72.0, 44.0], 300, "AA"),
        ("00003", "C", [-10.0, 10.0], 0, "AA"),       # no population: no weight
        ("00004", "D", None, 50, "AA"),                # no location: counted, no weight
        ("00005", "E", [-71.0], 70, "AA"),             # one coordinate: no weight
        ("00006", "F", [-90.0, 30.0], None, "BB"),     # only unknown population: null centre
        ("00007", "G", [-80.0, 35.0], 10, None),       # no state: left out
    ], "_id string, city string, loc array<double>, pop bigint, state string")
    got = {r["state"]: r for r in pop.state_centroids(zips).collect()}
    assert set(got) == {"AA", "BB"}
    aa = got["AA"]
    assert (aa["num_zips"], aa["population"]) == (5, 520)
    assert math.isclose(aa["lon"], (-70.0 * 100 - 72.0 * 300) / 400)
    assert math.isclose(aa["lat"], (40.0 * 100 + 44.0 * 300) / 400)
    assert got["BB"]["lon"] is None and got["BB"]["lat"] is None


def test_urban_areas_link_through_dense_places_only(spark):
    km = 1 / 111.195  # degrees of latitude
    zips = spark.createDataFrame([
        ("00009", "A", [179.99, 0.0], 60_000, "AA"),
        ("00002", "B", [-179.98, 0.0], 50_000, "BB"),          # 3 km on, across the 180th meridian
        ("00003", "C", [179.99, 9 * km], 0, "AA"),             # a chain of dense places to the north
        ("00004", "D", [179.99, 18 * km], 55_000, None),
        ("00005", "E", [179.99, 27.5 * km], None, "AA"),       # dense by its neighbour
        ("00006", "F", [179.99, 36 * km], 10, "AA"),           # joins, but is not dense
        ("00007", "G", [179.99, 45 * km], 49_000, "AA"),       # only the sparse one is in reach
        ("00001", "H", [40.0, 40.0], 50_000, "CC"),            # an area by itself
        ("00008", "I", None, 90_000, "CC"),
        ("00010", "J", [200.0, 40.0], 90_000, "CC"),
    ], "_id string, city string, loc array<double>, pop bigint, state string")
    got = {r["zip"]: (r["area"], r["area_population"]) for r in pop.urban_areas(zips).collect()}
    chain = {z: ("00002", 165_010) for z in ("00009", "00002", "00003", "00004", "00005", "00006")}
    assert got == chain | {"00001": ("00001", 50_000)}
    assert pop.urban_areas(zips.limit(0)).count() == 0
