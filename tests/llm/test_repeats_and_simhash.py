"""Repeat removal and near-duplicate groups against brute force."""

import random
from functools import reduce

import numpy as np
import xxhash
from corpus_rows import SENTENCES, documents, odd_documents

from gradeline.llm.repeats import remove_repeats
from gradeline.llm.simhash import (covering_masks, drop_near_duplicates, fingerprint, fingerprint_links,
                                   simhash_groups, star_links)


def kept_bytes(rows, length=100):
    """What stays of each text when all strings are compared one by one."""
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        data = text.encode()
        covered = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start:start + length]
            if window in seen:
                covered[start:start + length] = b"\1" * length
            seen.add(window)
        runs = len([run for run in bytes(covered).split(b"\0") if run])
        kept[doc_id] = (len(data), sum(covered), runs, bytes(b for b, c in zip(data, covered) if not c))
    return kept


def test_repeats_match_brute_force(spark):
    pick = random.Random(5)
    rows = [(i, " ".join(pick.choice(SENTENCES)[pick.randrange(30):] for _ in range(pick.randrange(12))))
            for i in range(40)]
    rows += [(40, "ab" * 300), (41, "x" * 99), (42, "x" * 100), (43, "x" * 350), (44, "é" * 120), (45, "")]
    got = remove_repeats(documents(spark, [(i, t, "en", "a") for i, t in rows])).collect()
    expected = kept_bytes(rows)
    assert len(got) == len(rows)
    for row in got:
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == expected[row.doc_id]


def brute_groups(prints):
    root = {i: i for i in prints}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in prints}


def test_simhash_groups_match_brute_force(spark):
    pick, rows = random.Random(3), []
    for i in range(60):
        words = (SENTENCES[i % 4] + " " + SENTENCES[i // 4 % 4]).split() * 6
        for _ in range(pick.randrange(4)):
            words[pick.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    got = simhash_groups(documents(spark, [(i, t, "en", "a") for i, t in rows])).collect()
    prints = {i: fingerprint(t, 3) for i, t in rows}
    groups = brute_groups(prints)
    assert len(set(groups.values())) < 60
    assert {r.doc_id: (r.fp % 2**64, r.component_id) for r in got} == {i: (prints[i], groups[i]) for i in prints}


def test_fingerprint_takes_the_majority_of_each_bit():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d e")]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 3)
    assert fingerprint("A b\tc\x0bD  e", 3) == expected
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0
    assert fingerprint("Two words", 3) == xxhash.xxh64_intdigest("two words", 42)


def test_masks_cover_every_triple():
    masks = covering_masks(list(range(64)), 3)
    triples = [(1 << a | 1 << b | 1 << c) for a in range(64) for b in range(a) for c in range(b)]
    assert all(any(not mask & triple for mask in masks) for triple in triples)


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr("gradeline.llm.simhash.DIRECT_BUCKET", 2)
    pick = random.Random(1)
    values = {reduce(lambda v, _: v ^ 1 << pick.randrange(64), range(pick.randrange(9)), 2**63 + 12345)
              for _ in range(150)}
    prints = {v: v for v in values}
    frame = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fp long")
    links = [(r.a % 2**64, r.b % 2**64) for r in fingerprint_links(frame, 3).collect()]
    assert all((a, b) != (b, a) for a, b in links)
    root = {v: v for v in values}

    def find(v):
        return v if root[v] == v else find(root[v])

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    assert {v: find(v) for v in values} == brute_groups(prints)


def test_star_links_join_chains():
    members = np.array([0, 0b111, 0b111111, 1 << 40 | 1 << 41 | 1 << 42 | 1 << 43], np.uint64)
    assert sorted(star_links(members, 3)) == [(0, 0b111), (0, 0b111111)]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    n = docs.count()
    assert remove_repeats(docs).count() == n
    later = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert later[7].n_removed == later[7].n_bytes > 100_000
    groups = simhash_groups(docs)
    assert groups.count() == n
    blank = {r.component_id for r in groups.collect() if r.fp == 0}
    assert blank == {2}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == groups.select("component_id", "fp").distinct().groupBy("component_id").count().count()
    empty = docs.limit(0)
    assert remove_repeats(empty).count() == simhash_groups(empty).count() == drop_near_duplicates(empty).count() == 0
