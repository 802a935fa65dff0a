import numpy as np
import pytest

from quarry.operators import links as lk
from quarry.plans.graph import adjacency


def _graph(spark, lines):
    rows = adjacency(spark.createDataFrame([(x,) for x in lines], "value string"))
    return rows, lk.both_ways(rows.where("v is not null"))


def test_lines_are_read_as_links(spark):
    rows, links = _graph(spark, ["1 2  2 x 99999999999999999999", " 3\t1 3 ", "4", "", "y 5"])
    assert sorted(tuple(r) for r in rows.collect() if r.v) == [(1, 2), (1, 2), (3, 1), (3, 3)]
    assert [r.u for r in rows.collect() if r.v is None] == [4]
    assert sorted(map(tuple, links.collect())) == [(1, 2), (1, 3), (2, 1), (3, 1)]


def test_distances_equal_a_plain_search(spark):
    rng = np.random.default_rng(1)
    lines = [" ".join(map(str, rng.integers(1, 60, 2))) for _ in range(70)] + ["5 1", "100 101", "101 102", "102 100"]
    _, links = _graph(spark, lines)
    near = {}
    for u, v in links.collect():
        near.setdefault(u, set()).add(v)
    plain, last = {5: 0}, {5}
    while last:
        last = {v for u in last for v in near.get(u, ())} - plain.keys()
        plain |= dict.fromkeys(last, max(plain.values()) + 1)
    assert max(plain.values()) > 3 and 100 not in plain
    assert {r.node_id: r.distance for r in lk.distances(links, 5).collect()} == plain
    assert [tuple(r) for r in lk.distances(links, 7777).collect()] == [(7777, 0)]


@pytest.mark.parametrize("lonely", [0, 7])
def test_importance_equals_the_exact_solution(spark, lonely):
    rng = np.random.default_rng(2)
    lines = [f"1 {v}" for v in range(2, 30)] + [" ".join(map(str, rng.integers(1, 40, 2))) for _ in range(40)] + ["200 201"]
    rows, links = _graph(spark, lines + [str(300 + k) for k in range(lonely)])
    nodes = rows.selectExpr("u as node_id").union(rows.where("v is not null").select("v")).distinct()
    ids = sorted(r.node_id for r in nodes.collect())
    move = np.zeros((len(ids), len(ids)))
    for u, v in links.collect():
        move[ids.index(v), ids.index(u)] = 1
    move = np.where(move.sum(0) > 0, move / np.maximum(1, move.sum(0)), 1 / len(ids))
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * move, np.full(len(ids), 0.15 / len(ids)))
    found = {r.node_id: r.weight for r in lk.importance(nodes, links).collect()}
    assert np.allclose([found[i] for i in ids], exact, rtol=1e-3)
    assert sum(found.values()) == pytest.approx(1, abs=1e-3)


def test_no_links(spark):
    rows, links = _graph(spark, ["3", "4"])
    assert {r.weight for r in lk.importance(rows.selectExpr("u as node_id"), links).collect()} == {0.5}


def test_links_of_a_hub_fill_several_rows(spark, monkeypatch):
    rows, links = _graph(spark, ["1 " + " ".join(map(str, range(2, 12))), "2 3", "50 x"])
    nodes = rows.selectExpr("u as node_id").union(rows.where("v is not null").select("v")).distinct()
    weights = lambda: [round(r.weight, 9) for r in lk.importance(nodes, links, settled=0.5).orderBy("node_id").collect()]
    whole = weights()
    monkeypatch.setattr(lk, "ENDS_AT_ONCE", 3)
    assert len(whole) == 12 and weights() == whole
