"""Connected components against a plain search."""

import random

from smogline.llm import components
from smogline.llm.components import connected_components


def expected(links):
    component = {node: node for link in links for node in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return sorted(component.items())


def test_every_node_gets_its_smallest_reachable_one(spark):
    rng = random.Random(3)
    links = [(rng.randrange(-60, 240), rng.randrange(-60, 240)) for _ in range(120)]
    links += [(n, n + 1) for n in range(1000, 1040)] + [(n, 2000) for n in range(2001, 2100)] + [(5000, 5000), (1000, 1001)]
    assert sorted(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect())) == expected(links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_a_round_moves_the_links_twice(spark, monkeypatch):
    moves, saved = [], components.saved

    def counted(df, name):
        moves.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return saved(df, name)

    monkeypatch.setattr(components, "saved", counted)
    connected_components(spark.createDataFrame([(n, n + 1) for n in range(9)], "a long, b long"))
    assert len(moves) > 2 and max(moves[1:]) <= 2
