"""Connected components of chains, stars and random graphs."""

from __future__ import annotations

import random

from paceline.llm.components import connected_components


def expected(links):
    label = {x: x for link in links for x in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_chain_star_and_random_links(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    rng.shuffle(chain)
    links = [*chain, *[(-5, i) for i in range(1000, 1200)], *[(rng.randrange(2000, 2100), rng.randrange(2100, 2200)) for _ in range(60)], (8, 9), (9, 8)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == expected(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
