"""The grid search finds the same station as a comparison of all pairs."""

import random

from analogcast.operators.stations import nearest_station, station_assignment


def _stations(spark, rows):
    named = [("live", i, f"S{i}", f"K{i}", lat, lon) for i, (lat, lon) in enumerate(rows)]
    return spark.createDataFrame(named, "list string, list_order int, name string, code string, lat double, lon double")


def test_nearest_of_all_pairs(spark):
    rng = random.Random(5)
    # A dense city, single stations far off, two at one place, and corners of the map.
    stations = [(42 + rng.random() / 4, -71 - rng.random() / 4) for _ in range(60)]
    stations += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(15)] + [(10.0, 10.0), (10.0, 10.0), (90.0, 180.0), (-90.0, -180.0)]
    points = [(42 + rng.random() / 2, -71 - rng.random() / 2) for _ in range(60)] + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    # Ties, cell borders, and a position off the map.
    points += [(10.0, 10.0), (0.0, 0.0), (32.0, -64.0), (32.0, -64.0), (-0.0, 8.0), (500.0, -900.0)]
    centroids = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "pair_id long, lat double, lon double")
    found = {r.pair_id: (r.dist2, r.station_code) for r in nearest_station(centroids, _stations(spark, stations)).collect()}
    for i, (lat, lon) in enumerate(points):
        distance, order = min(((lat - a) ** 2 + (lon - b) ** 2, k) for k, (a, b) in enumerate(stations))
        assert found[i][1] == f"K{order}" and abs(found[i][0] - distance) <= 1e-9 * distance, (i, lat, lon)
    assert len(found) == len(points)


def test_default_and_single_station(spark):
    segments = spark.createDataFrame([(1, [[42.0, -71.0]]), (2, None)], "pair_id long, path array<array<double>>")
    stations = _stations(spark, [(0.0, 0.0), (41.0, -70.0)])
    code = lambda rows: {r.pair_id: r.station_code for r in rows.collect()}
    assert code(station_assignment(segments, stations, "D")) == {1: "K1", 2: "D"}
    assert code(station_assignment(segments, stations, "D", only="Z")) == {1: "Z", 2: "Z"}
    assert code(station_assignment(segments, stations.limit(0), "D")) == {1: "D", 2: "D"}
