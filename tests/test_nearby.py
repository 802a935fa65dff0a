import math
import random

import pytest

from quarry.operators.nearby import EARTH_MM, nearest_others

SCHEMA = "id long, lat double, lon double, value double"


def _distance(a, b):
    (p, q), (r, s) = ([math.radians(v) for v in x[1:3]] for x in (a, b))
    half = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return round(2 * EARTH_MM * math.asin(min(1, math.sqrt(half))))


def _plain(rows, k):
    return {a[0]: sorted((_distance(a, b), b[0]) for b in rows if b[0] != a[0])[:k] for a in rows}


def _got(spark, rows, k, tile):
    found = nearest_others(spark.createDataFrame(rows, SCHEMA), k, tile).collect()
    assert len(found) == len(rows)
    return {r.id: [(n.distance, n.id) for n in r.neighbours] for r in found}


def test_equals_comparing_all_points(spark):
    """A town, points all over the earth, some about the date line and the poles, and a place with many points."""
    rng = random.Random(5)
    places = [(rng.gauss(52, 0.05), rng.gauss(4.9, 0.05)) for _ in range(150)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(80)]
    places += [(rng.uniform(-3, 3), rng.choice([-180, 180]) + rng.uniform(-1, 1)) for _ in range(40)]
    places += [(s * rng.uniform(88, 90), rng.uniform(-180, 180)) for s in (-1, 1) for _ in range(15)]
    places += [(52.0, 4.9)] * 60
    ids = rng.sample(range(10_000), len(places))
    rows = [(i, float(lat), float(lon), float(i)) for i, (lat, lon) in zip(ids, places)]
    assert _got(spark, rows, 5, 16) == _plain(rows, 5)


@pytest.mark.parametrize("n", [0, 1, 2, 4])
def test_few_points(spark, n):
    rows = [(i, 50.0 + i // 2, 4.0, 1.0) for i in range(n)]
    assert _got(spark, rows, 3, 2) == _plain(rows, 3)
