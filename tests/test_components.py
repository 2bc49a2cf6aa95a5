"""Connected components: long chains are followed to the end; stars and isolated pairs are exact."""

import random

from tessera.operators.components import connected_components


def test_chain_star_and_pairs(spark):
    rnd = random.Random(2)
    chain = list(range(1000, 1400))
    rnd.shuffle(chain)
    edges = [(a, b) for a, b in zip(chain, chain[1:])]  # a path of 400 vertices in random id order
    edges += [(5000, v) for v in range(5001, 5300)]  # a star of 300 vertices
    edges += [(7, 8), (8, 7), (9, 9)]  # a repeated edge and a self loop
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    want = {v: 1000 for v in range(1000, 1400)}
    want.update({v: 5000 for v in range(5000, 5300)})
    want.update({7: 7, 8: 7})
    assert got == want
