import random

import pytest

from quarry.operators.asof import latest_before


@pytest.mark.parametrize("stretch_rows", [10**6, 25])
def test_latest_before_equals_a_plain_search(spark, stretch_rows):
    """A busy key in several stretches of time gives the same as in one."""
    rng = random.Random(1)
    left = [(rng.choice("aaaab"), rng.randint(0, 80), float(k)) for k in range(150)] + [("c", 5, 0.0), (None, 9, 0.0), ("a", None, 0.0), ("a", 7, None), ("a", 7, None)]
    right = {(rng.choice("aaaaad"), rng.randint(20, 60)): rng.random() for _ in range(40)}
    plain = []
    for key, time, value in left:
        earlier = [t for k, t in right if k == key and time is not None and t < time]
        plain.append((key, time, value, max(earlier, default=None), right[key, max(earlier)] if earlier else None))
    found = latest_before(
        spark.createDataFrame(left, "station string, day int, rain double"),
        spark.createDataFrame([(*k, v) for k, v in right.items()], "station string, day int, heat double"),
        "station", "day", "heat", stretch_rows,
    )
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain))
