"""Components of chains, stars and rings against a plain search."""

import random

from wayfare.llm.components import components


def test_components_equal_a_plain_search(spark):
    draw = random.Random(9)
    links = [(i, i + 1) for i in range(0, 60)] + [(-5, i) for i in range(100, 140)] + [(200, 200), (7, 7)]
    links += [(draw.randrange(300, 420), draw.randrange(300, 420)) for _ in range(60)]
    draw.shuffle(links)
    label = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in label:
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    frame = spark.createDataFrame(links, "a long, b long")
    assert {row.node: row.label for row in components(frame).collect()} == label
    assert components(frame.limit(0)).collect() == []
