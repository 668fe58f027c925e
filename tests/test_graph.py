import random

import pytest

from aeroflux.operators import graph


def chain(spark, n):
    """A chain of airports in mixed order, so no label is near its end."""
    names = [f"N{k:05d}" for k in range(n)]
    random.Random(3).shuffle(names)
    return spark.createDataFrame([(a, b, 1) for a, b in zip(names, names[1:])], "SRC string, DST string, W long")


def test_long_chain_is_one_component(spark):
    rows = graph.connected_components(chain(spark, 1100)).collect()
    assert len(rows) == 1100
    assert {(r["COMPONENT"], r["COMPONENT_SIZE"]) for r in rows} == {("N00000", 1100)}


def test_separate_components_and_self_loops(spark):
    edges = spark.createDataFrame([("B", "A", 1), ("C", "B", 1), ("E", "D", 1), ("F", "F", 1), ("A", None, 1)],
                                  "SRC string, DST string, W long")
    found = {r["AIRPORT"]: r["COMPONENT"] for r in graph.connected_components(edges).collect()}
    assert found == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "D", "F": "F"}


def test_limit_on_rounds_is_an_error(spark):
    edges = spark.createDataFrame([(f"N{k}", f"N{k + 1}", 1) for k in range(6)], "SRC string, DST string, W long")
    with pytest.raises(RuntimeError, match="2 rounds"):
        graph.min_hops(edges, "N0", max_rounds=2).collect()
    with pytest.raises(RuntimeError, match="1 rounds"):
        graph.connected_components(edges, max_rounds=1).collect()
    assert graph.min_hops(edges, "N0").count() == 7
