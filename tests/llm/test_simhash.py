"""SimHash groups against fingerprints and links computed pair by pair."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from genefold.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    found = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 4 and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


def test_groups_of_odd_documents(odd_docs, odd_texts):
    got = simhash.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(odd_texts)}
    assert {r["doc_id"]: r["print"] % 2**64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_components(prints)


def test_masks_cover_every_set_of_bits():
    masks = simhash.covering_masks(4)
    pick = random.Random(5)
    for _ in range(20_000):
        flipped = sum(1 << b for b in pick.sample(range(64), pick.randrange(1, 5)))
        assert any(not flipped & m for m in masks)


@pytest.mark.parametrize("limit", [20_000, 3])
def test_links_connect_what_pairs_connect(spark, limit):
    pick = random.Random(6)
    prints = set()
    for _ in range(40):
        at = pick.getrandbits(64)
        for _ in range(pick.randrange(1, 12)):
            prints.add(at)
            for b in pick.sample(range(64), pick.randrange(1, 6)):
                at ^= 1 << b
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = simhash.close_links(spark.createDataFrame(signed, "print long"), bucket_limit=limit)
    groups = {i: i for i in prints}

    def root(x):
        while groups[x] != x:
            x = groups[x]
        return x

    for r in links.collect():
        a, b = root(r["a"] % 2**64), root(r["b"] % 2**64)
        groups[max(a, b)] = min(a, b)
    expected = plain_components({p: p for p in prints})
    assert {p: root(p) for p in prints} == expected


def test_joins_that_grow_with_the_masks_are_not_broadcast(spark, monkeypatch):
    plans = []

    def noted(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(simhash, "stored", noted)
    links = simhash.close_links(spark.range(100).selectExpr("id AS print"))
    assert plans and "BroadcastExchange" not in plans[0]
    assert "BroadcastExchange" not in links._jdf.queryExecution().executedPlan().toString()


def test_one_document_of_each_group_stays(odd_docs, odd_texts):
    groups = plain_components({i: plain_fingerprint(t) for i, t in enumerate(odd_texts)})
    kept = simhash.keep_one_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values()))


def test_empty_table(odd_docs):
    none = odd_docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.keep_one_each(none).count() == 0
