"""SimHash groups against fingerprints and links found by comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from made_text import prose

from epiframe.llm.components import components
from epiframe.llm.simhash import links, near_duplicates


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: dict, radius: int) -> dict:
    """The smallest key that each key reaches."""
    root = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= radius and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_and_groups(spark):
    rng = random.Random(5)
    base = [prose(rng, 300) for _ in range(8)]
    texts = [None, "", " \t\n", "One", "one two", "ÉCOLE Straße x", "a b c a b c a b c"] + base
    for text in base * 3:
        words = text.split()
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    texts += base[:2] * 3
    values = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    expected = {k: (f"{values[k]:016x}", c) for k, c in groups(values, 2).items()}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == expected


@pytest.mark.parametrize("radius", [1, 2])
@pytest.mark.parametrize("shard_limit", [3, 2000])
def test_links_of_close_numbers(spark, radius, shard_limit):
    rng = random.Random(radius)
    values = {rng.getrandbits(63) for _ in range(20)}
    for _ in range(80):
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)))
    expected = groups({v: v for v in values}, radius)
    found = links(spark.createDataFrame([(v,) for v in values], "fp long"), radius, shard_limit)
    roots = {r.node: r.root for r in components(found).collect()}
    assert {v: roots.get(v, v) for v in values} == expected


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
