import numpy as np

from quarry.llm import neighbours


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.6).tolist() for i in range(1500)]
    for i in range(300, 340):
        vectors[i] = vectors[300]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    matrix = np.array(vectors)
    matrix = matrix / np.sqrt((matrix**2).sum(1))[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        scores = matrix @ matrix[q]
        scores[q] = -2
        best = np.lexsort((np.arange(1500), -scores.round(12)))[:5]
        hits += len({i for i, _ in found[q].values()} & set(best.tolist()))
        assert sorted(found[q]) == [1, 2, 3, 4, 5]
    assert hits >= 0.9 * 5 * 30
    assert [found[300][k][0] for k in range(1, 6)] == [301, 302, 303, 304, 305]


def test_chi_squared_quantile():
    assert abs(neighbours.chi_squared_quantile(0.95, 8) - 15.507) < 1e-3


def test_empty(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(table, table).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)]
    table = spark.createDataFrame(rows + [rows[1]] * 9 + [rows[0]] * 3, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5)]
