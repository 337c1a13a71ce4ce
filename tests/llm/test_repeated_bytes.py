"""Removal of repeated byte strings against a search over all strings of the corpus."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from made_text import prose

from epiframe.llm.repeated_bytes import without_repeats
from epiframe.session import shared_dir


def brute_force(rows: list[tuple], size: int) -> dict:
    seen, out = set(), {}
    for key, text in sorted(rows):
        body = (text or "").encode()
        gone = bytearray(len(body))
        for at in range(len(body) - size + 1):
            part = body[at : at + size]
            if part in seen:
                gone[at : at + size] = b"\1" * size
            seen.add(part)
        kept = bytes(b for b, g in zip(body, gone) if not g)
        out[key] = (len(body), sum(gone), len([g for g in bytes(gone).split(b"\0") if g]), kept)
    return out


@pytest.mark.parametrize("shard_stretches", [5, 10_000])
def test_same_bytes_go_as_in_a_full_search(spark, shard_stretches):
    rng = random.Random(3)
    shared = [prose(rng, n) for n in (8, 12, 30, 90)]
    texts = [None, "", "short", "ab" * 150, "x" * 500, "é漢😀" * 40, prose(rng, 3000)]
    for _ in range(60):
        pieces = [prose(rng, rng.randint(0, 40)), rng.choice(shared), prose(rng, rng.randint(0, 20)), rng.choice(shared)]
        texts.append("".join(pieces[: rng.randint(1, 4)]))
    texts += [texts[20]] * 5 + ["ab" * 90 + prose(rng, 5), texts[6][500:900], "y" + "x" * 300]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(k, t, "extra") for k, t in rows], "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, size=40, shard_stretches=shard_stretches).collect()}
    assert got == brute_force(rows, 40)


def test_empty_table_and_repeated_keys(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(docs).count() == 0
    text = prose(random.Random(1), 60)
    rows = spark.createDataFrame([(1, text), (1, text + " end"), (None, "a")], "doc_id long, text string")
    assert without_repeats(rows).count() == 3


def test_written_tables_are_small_beside_the_texts(spark):
    rng = random.Random(5)
    shared = prose(rng, 3000)
    texts = [prose(rng, 400) + shared[at : at + 1500] for at in range(0, 12_000, 40)]
    folder = Path(shared_dir(spark).removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet") if f.is_file())
    before = stored()
    removed = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).agg({"n_removed": "sum"}).first()[0]
    assert removed > 300_000
    assert stored() - before < 0.1 * sum(map(len, texts))
