"""Linked establishments equal a union-find over all pairs (small input)."""

import pytest

from gradeline.operators.links import linked_groups
from gradeline.plans import analytics


def _union_find(rows, norm):
    parent = {r["camis"]: r["camis"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            same_phone = a["phone"] is not None and a["phone"] == b["phone"]
            ka, kb = norm(a), norm(b)
            if same_phone or (ka is not None and ka == kb):
                ra, rb = find(a["camis"]), find(b["camis"])
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}


def _norm(r):
    import re

    if r["building"] is None or r["street"] is None or r["zipcode"] is None:
        return None
    return "|".join(re.sub(r"\s+", " ", v.strip().upper()) for v in (r["building"], r["street"], r["zipcode"]))


def test_chain_links_transitively(spark):
    # Made-up restaurants: 1-2 share a phone, 2-3 an address (differently
    # padded), 3-4 a phone; 5 shares nothing; 6 lacks a zip code.
    rows = [("1", "555", "1", "Main St", "10001"), ("2", "555", "9", "Oak  Ave", "10002"),
            ("3", "777", " 9 ", "oak ave", "10002"), ("4", "777", None, None, None),
            ("5", "999", "1", "Main St", "10009"), ("6", None, "9", "Oak Ave", None)]
    df = spark.createDataFrame(rows, "camis string, phone string, building string, street string, zipcode string")
    got = {r.camis: (r.group_id, r.group_size) for r in linked_groups(df).collect()}
    assert got == {"1": ("1", 4), "2": ("1", 4), "3": ("1", 4), "4": ("1", 4)}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_union_find(spark, request, which):
    data_dir = request.getfixturevalue(which)
    from gradeline.plans.layers import gold

    dims = [r.asDict() for r in gold(spark, data_dir).restaurants.collect()]
    expected = _union_find([r for r in dims if r["camis"] is not None], _norm)
    got = {r.camis: (r.group_id, r.group_size) for r in analytics.linked_establishments(spark, data_dir).collect()}
    assert got == expected
