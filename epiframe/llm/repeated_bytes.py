"""Removal of long byte strings that occur earlier in the corpus.

Two copies of a string of ``size`` bytes have the same smallest hash among
their short grams, at the same place.  So the corpus is cut into stretches of
starting places with one such gram, and copies can only meet among stretches
of equal grams.  The grams' hashes are dealt into ranges, packed to a few
bytes each, and only stretches whose hash occurs again are looked at further.

Of equal stretches, told by a second hash of all their bytes, every later one
is a copy as a whole.  Only where different stretches have one seed are the
first of each read from the texts and dealt into shards.  A shard is sorted by
a suffix array of all its stretches together, which is built by doubling: the
order of strings of 16 bytes follows from that of their halves, and so on up to
``size``.  Neighbours that share ``size`` bytes are copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.tables import read, written

GRAM = 20
#: Starting places that are cut into stretches at once; their numbers take the last bits of a gram's hash.
AT_ONCE = 1 << 19
PLACE = np.uint64(2 * AT_ONCE - 1)
#: An odd factor for each place within a stretch, and what takes it back.
FACTOR = 0xC2B2AE3D27D4EB4F
INVERSE = pow(FACTOR, -1, 1 << 64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash for every ``GRAM`` bytes in a row."""
    factor, hashes, width, by_width = np.uint64(0x9E3779B97F4A7C15), data + np.uint64(1), 1, {}
    while width <= GRAM:
        by_width[width] = hashes
        hashes = hashes[:-width] * factor + hashes[width:] if len(hashes) > width else hashes[:0]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    grams = by_width[16][: len(data) - GRAM + 1] * factor + by_width[4][16:]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    return grams


def powers(factor: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, factor, np.uint64)), dtype=np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(FACTOR)
    return hashes ^ (hashes >> np.uint64(32))


def stretches(bodies: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """Of every stretch of starting places with one smallest gram: whose it is, first place, number of places, the gram's hash and one of all bytes."""
    data, ends = np.frombuffer(b"".join(bodies), np.uint8), np.cumsum([len(b) for b in bodies])
    places, window, found = len(data) - size + 1, size - GRAM + 1, []
    if places < 1:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    begins = np.append(0, ends[:-1])
    # Strings don't reach from one text into the next.
    bounds = np.unique(np.append(begins, np.maximum(ends - size + 1, begins)))
    most = min(AT_ONCE, places) + window
    factors, inverses = powers(FACTOR, most), powers(INVERSE, most)
    for start in range(0, places, AT_ONCE):
        grams = gram_hashes(data[start : start + AT_ONCE + size - 1].astype(np.uint64))
        here = len(grams) - window + 1
        least, width = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), 1
        while width * 2 <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:here], least[window - width :])
        new = np.append(True, least[1:] != least[:-1])
        new[bounds[slice(*np.searchsorted(bounds, [start, start + here]))] - start] = True
        first = np.flatnonzero(new)
        owner, counts = np.searchsorted(ends, first + start, side="right"), np.diff(np.append(first, here))
        inside = first + start + size <= ends[owner]
        first, owner, counts = first[inside], owner[inside], counts[inside]
        sums = np.append(np.uint64(0), np.cumsum(grams * factors[: len(grams)], dtype=np.uint64))
        whole = (sums[first + counts + window - 1] - sums[first]) * inverses[first] + counts.astype(np.uint64)
        found.append((owner, first + start - begins[owner], counts, mixed(grams[least[first] & PLACE]), mixed(whole)))
    return tuple(map(np.concatenate, zip(*found)))


def ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct keys in order."""
    order = np.argsort(keys)
    found = keys[order]
    out = np.empty(len(keys), np.uint64)
    out[order] = np.cumsum(np.append(False, found[1:] != found[:-1]))
    return out


def suffix_order(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the starting places in the order of the ``size`` bytes there, and which have the same bytes as the one before.

    Places with the same bytes stay in the order given.
    """
    keys, width = np.zeros(len(data) - 7, np.uint64), 8
    for i in range(8):
        keys = (keys << np.uint64(8)) | data[i : len(keys) + i]
    ranked = ranks(keys)
    while width * 2 <= size:
        ranked = ranks((ranked[:-width] << np.uint64(32)) | ranked[width:])
        width *= 2
    keys = (ranked[starts] << np.uint64(32)) | ranked[starts + size - width]
    order = np.argsort(keys, kind="stable")
    found = keys[order]
    return order, np.append(False, found[1:] == found[:-1])


def later_copies(bodies: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """(body, place) of every string of ``size`` bytes that also starts in an earlier body, or earlier in the same."""
    lengths = np.array([len(b) for b in bodies], np.int64)
    counts, begins = lengths - size + 1, np.cumsum(lengths) - lengths
    if not len(bodies):
        return (np.empty(0, np.int64),) * 2
    whose = np.repeat(np.arange(len(bodies)), counts)
    place = np.arange(len(whose)) - np.repeat(np.cumsum(counts) - counts, counts)
    order, same = suffix_order(np.frombuffer(b"".join(bodies), np.uint8), begins[whose] + place, size)
    later = np.sort(order[same])
    return whose[later], place[later]


def merged(spans: np.ndarray) -> np.ndarray:
    """Sorted spans without overlaps; spans that touch become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]], axis=1)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 100, shard_stretches: int = 50_000, range_stretches: int = 2_000_000) -> DataFrame:
    """One row per input row: the key, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (the remaining bytes).

    A byte goes if a string of ``size`` (at least 32) bytes around it also
    starts earlier, in a text with a smaller key or in the same text.  All
    strings are judged on the input.  Null texts are empty.  Rows that repeat
    a key are told apart by their text's checksum; a null key comes first.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    marked = docs.select(F.col(key).alias("id"), F.coalesce(F.col(key), F.lit(-(1 << 63))).alias("key"), F.crc32(body).alias("sum"), body.alias("body"))
    expected = 2 * (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // (size - GRAM + 2)
    ranges, shards = expected // range_stretches + 1, expected // shard_stretches + 1

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, sums = batch["key"].to_numpy(np.int64), batch["sum"].to_numpy(np.int64)
            owner, at, n, seed, whole = stretches(batch["body"].to_list(), size)
            part = ((seed >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            found, starts = np.unique(part[order], return_index=True)
            for number, chosen in zip(found.tolist(), np.split(order, starts[1:])):
                whose, texts = np.unique(owner[chosen], return_inverse=True)
                columns = {"keys": keys[whose], "sums": sums[whose].astype(np.uint32), "texts": texts.astype(np.int32), "at": at[chosen].astype(np.int32), "n": n[chosen].astype(np.int32), "seeds": seed[chosen].astype(np.uint32), "wholes": whole[chosen]}
                yield pd.DataFrame({"part": [number]} | {name: [values.tobytes()] for name, values in columns.items()})

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        """Stretches that are copies as a whole, without a seed, and the first of each where several share a seed."""
        column = lambda name, kind: np.concatenate([np.frombuffer(v, kind) for v in rows[name]])
        seeds = column("seeds", np.uint32)
        order = np.argsort(seeds)
        same = seeds[order[1:]] == seeds[order[:-1]]
        chosen = order[np.append(same, False) | np.append(False, same)]
        before = np.cumsum([0] + [len(v) // 8 for v in rows["keys"]])[:-1]
        texts = (column("texts", np.int32) + np.repeat(before, [len(v) // 4 for v in rows["texts"]]))[chosen]
        seeds, whole, at, n = seeds[chosen], column("wholes", np.uint64)[chosen], column("at", np.int32)[chosen], column("n", np.int32)[chosen]
        key, checksum = column("keys", np.int64)[texts], column("sums", np.uint32)[texts].astype(np.int64)
        order = np.lexsort((at, checksum, key, whole, seeds))
        seeds, whole, at, n, key, checksum = (v[order] for v in (seeds, whole, at, n, key, checksum))
        new_seed = np.append(True, seeds[1:] != seeds[:-1])[: len(seeds)]
        new = new_seed | np.append(True, whole[1:] != whole[:-1])[: len(seeds)]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        # Rows that come twice are one text.
        copy = (key != key[first]) | (checksum != checksum[first]) | (at != at[first])
        group = np.cumsum(new_seed) - 1
        wanted = new & (np.bincount(group[new], minlength=1)[group] > 1)
        seed = pd.Series(seeds.astype(np.int64) + (int(rows["part"].iloc[0]) << 32), dtype="Int64").mask(copy)
        return pd.DataFrame({"key": key, "sum": checksum, "at": at, "n": n, "seed": seed})[copy | wanted]

    dealt = marked.select("key", "sum", "body").mapInPandas(deal, "part int, keys binary, sums binary, texts binary, at binary, n binary, seeds binary, wholes binary")
    again = written(dealt.groupBy("part").applyInPandas(repeated, "key long, sum long, at int, n int, seed long"), "repeated-stretches")
    copies = again.where("seed is null").select("key", "sum", F.col("at").alias("start"), (F.col("at") + F.col("n") + size - 1).alias("end"))
    wanted = again.where("seed is not null").groupBy("key", "sum").agg(F.collect_list(F.struct("at", "n", "seed")).alias("s"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [
                (seed % shards, row.key, row.sum, at, row.body[at : at + n + size - 1])
                for row in batch.itertuples(index=False) for at, n, seed in zip(row.at.tolist(), row.n.tolist(), row.seed.tolist())
            ]
            yield pd.DataFrame(out, columns=["shard", "key", "sum", "at", "body"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["key", "sum", "at"]).drop_duplicates(["key", "sum", "at"])
        owner, place = later_copies(shard["body"].to_list(), size)
        new = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(place) != 1))[: len(owner)])
        last = place[np.append(new[1:], len(owner))[: len(new)] - 1]
        found = shard[["key", "sum", "at"]].iloc[owner[new]]
        return pd.DataFrame({"key": found["key"], "sum": found["sum"], "start": found["at"] + place[new], "end": found["at"] + last + size})

    pieces = marked.select("key", "sum", "body").join(wanted, ["key", "sum"]).select("key", "sum", "body", "s.at", "s.n", "s.seed")
    pieces = pieces.mapInPandas(cut, "shard long, key long, sum long, at int, body binary")
    found = pieces.groupBy("shard").applyInPandas(search, "key long, sum long, start int, end int")
    spans = written(copies.union(found).groupBy("key", "sum").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def removed(bodies: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for data, given in zip(bodies, found):
            cuts = merged(np.array([(s["start"], s["end"]) for s in given])).tolist() if given is not None and len(given) else []
            edges = [0, *(x for c in cuts for x in c), len(data)]
            rows.append((len(data), sum(b - a for a, b in cuts), len(cuts), b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    cut_rows = marked.join(spans, ["key", "sum"], "left").select("id", removed("body", "spans").alias("r"))
    return cut_rows.select(F.col("id").alias(key), "r.*")


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every text of ``documents`` without its repeated strings of 100 bytes."""
    kept = without_repeats(read(spark, tables, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
