"""Connected components agree with a union-find over the same links."""

from __future__ import annotations

import duckdb

from marketlens.operators.graph import connected_components
from marketlens.plans import jobs


def union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_long_chain_and_isolated_nodes(spark):
    # A chain 0-1-2-...-39 written in scrambled order, a triangle, and isolated nodes.
    nodes = [f"n{i:03d}" for i in range(60)]
    links = [(nodes[i], nodes[i + 1]) for i in range(39)][::-1]
    links += [(nodes[45], nodes[46]), (nodes[46], nodes[47]), (nodes[47], nodes[45])]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(links, "u string, v string"))
    assert {r.node: r.component_id for r in got.collect()} == union_find(nodes, links)


def test_copurchase_components_match_union_find(spark, sf001):
    con = duckdb.connect()
    products = [r[0] for r in con.sql(f"select product_id from '{sf001}/products.parquet'").fetchall()]
    known = set(products)
    rows = con.sql(f"select order_id, product_id from '{sf001}/order_items.parquet'").fetchall()
    by_order = {}
    for o, p in rows:
        if p in known:
            by_order.setdefault(o, []).append(p)
    links = [(ps[0], q) for ps in by_order.values() for q in ps[1:]]
    expected = union_find(products, links)
    sizes = {}
    for c in expected.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.product_id: (r.component_id, r.component_size)
           for r in jobs.product_copurchase_components(spark, sf001).collect()}
    assert got == {p: (c, sizes[c]) for p, c in expected.items()}
