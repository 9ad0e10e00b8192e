"""Connected components of long chains, stars and odd links."""

from snapmart.operators.components import connected_components


def test_a_long_chain_is_one_component(spark):
    chain = [(n, n + 1) for n in range(300)]
    links = [*chain, (500, 501), (502, 501), (501, 501), (500, 501), (600, None)]
    nodes = spark.createDataFrame([(n,) for n in [*range(301), 500, 501, 502, 600]], "node long")
    found = connected_components(nodes, spark.createDataFrame(links, "src long, dst long"))
    want = {n: 0 for n in range(301)} | {500: 500, 501: 500, 502: 500, 600: 600}
    assert {r["node"]: r["component"] for r in found.collect()} == want


def test_no_links(spark):
    nodes = spark.createDataFrame([(1,), (2,)], "node long")
    found = connected_components(nodes, spark.createDataFrame([], "src long, dst long"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1), (2, 2)]
