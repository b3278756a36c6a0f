"""Connected components of made-up links, with few of them and with many."""

import random

import pytest

from tidewater.llm import chosen_path, components


@pytest.mark.parametrize("few", [0, 1 << 19])
def test_components(spark, tmp_path, monkeypatch, few):
    monkeypatch.setattr(components, "FEW_LINKS", few)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rng = random.Random(2)
    chain = rng.sample(range(100, 160), 60)
    links = [*zip(chain, chain[1:]), (5, 9), (9, 5), (7, 5), (8, 8), *((200, i) for i in range(201, 230))]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 100 for i in chain} | {i: 5 for i in (5, 7, 9)} | {i: 200 for i in range(200, 230)}
    assert sorted(map(tuple, found)) == sorted(expected.items())


def test_large_nodes_are_merged(spark, tmp_path):
    """A document stands once beside the same main component, however many nodes have both."""
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rows = [(node, m, 1 if m < 4 else m, m, m) for node in (70, 71, 72) for m in range(1, 6)]
    large = spark.createDataFrame(rows, "node long, member long, label long, low long, high long")
    sets = spark.range(1, 9).selectExpr("id as row", "10 * id as n_shingles")
    found = chosen_path._merged(large, sets, str(tmp_path / "large")).select("node", "member", "set_size", "asks").collect()
    expected = [(1, m, 10 * m, False) for m in range(1, 6)] + [(1, m, 10 * m, True) for m in (4, 5)]
    assert sorted(map(tuple, found)) == sorted(expected)
