"""Bipartite connected components against a union-find over the same links."""

from __future__ import annotations

import random

from shelfscan.operators.components import bipartite_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("L", a)), find(("R", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("L", a)), set()).add(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    # A long chain (many rounds), a hub shared by many left nodes, and random links.
    edges = [(f"b{i:03d}", f"k{i}") for i in range(40)] + [(f"b{i + 1:03d}", f"k{i}") for i in range(39)]
    edges += [(f"h{i:03d}", "hub") for i in range(50)]
    edges += [(f"r{rnd.randrange(60):03d}", f"x{rnd.randrange(40)}") for _ in range(80)]
    df = spark.createDataFrame(edges, "left string, right string")
    got = {r.left: r.component for r in bipartite_components(spark, df, "left", "right").collect()}
    assert got == _union_find(edges)


def test_lone_nodes_are_their_own_component(spark):
    edges = spark.createDataFrame([("a", "x"), ("b", "x")], "left string, right string")
    nodes = spark.createDataFrame([("a",), ("c",), (None,)], "left string")
    got = {r.left: r.component for r in bipartite_components(spark, edges, "left", "right", nodes=nodes).collect()}
    assert got == {"a": "a", "b": "a", "c": "c"}


def _groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(("L", a)), find(("R", b))
        if ra != rb:
            parent[ra] = rb
    members = {}
    for a, b in pairs:
        members.setdefault(find(("L", a)), (set(), set()))
        members[find(("L", a))][0].add(a)
        members[find(("L", a))][1].add(b)
    return members


def test_barcode_brand_groups_on_items(spark, data_root):
    from shelfscan.plans import clusters, tables
    from shelfscan.sources import exports

    items = tables.build_items(exports.receipt_docs(spark, f"{data_root}/sf0.001"))
    pairs = {(r.barcode, r.brandCode) for r in items.collect() if r.barcode is not None and r.brandCode is not None}
    want = {}
    for bcs, codes in _groups(pairs).values():
        for b in bcs:
            want[b] = (min(bcs), len(bcs), len(codes))
    got = {r.barcode: (r.group_id, r.group_barcodes, r.group_brand_codes) for r in clusters.barcode_brand_groups(spark, items).collect()}
    assert got == want


def test_product_variant_clusters_on_items(spark, data_root):
    import unicodedata

    from shelfscan.plans import clusters, tables
    from shelfscan.sources import exports

    def norm(s):
        return unicodedata.normalize("NFC", " ".join(unicodedata.normalize("NFC", s).split()).casefold())

    items = tables.build_items(exports.receipt_docs(spark, f"{data_root}/sf0.001")).collect()
    barcodes = {r.barcode for r in items if r.barcode is not None}
    pairs = {
        (r.barcode, norm(r.description))
        for r in items
        if r.barcode is not None and r.description is not None and norm(r.description) not in ("", "item not found")
    }
    want = {b: (b, 1) for b in barcodes}
    for bcs, _ in _groups(pairs).values():
        for b in bcs:
            want[b] = (min(bcs), len(bcs))
    got = {r.barcode: (r.cluster_id, r.cluster_size) for r in clusters.product_variant_clusters(spark, spark.createDataFrame(items)).collect()}
    assert got == want
