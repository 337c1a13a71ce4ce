"""Near-duplicate texts by SimHash fingerprints, searched with BK-trees.

A fingerprint bit is set if most of the text's word shingles have it set in
their hash, so texts that share most shingles differ in few bits.
Fingerprints within two bits of each other agree fully in at least one of
three blocks of bits.  The fingerprints that share a block form a shard; the
shard's BK-tree keeps children by their Hamming distance to the parent, and a
search follows only the edges that can lead to a match.

A shard's tree is built in the task that the shuffle brings the shard to,
because the trees together grow with the corpus and cannot be broadcast.
Shards above ``shard_limit``, as thousands of near copies of one text make,
are not searched in one task: two fingerprints within two bits share a value
that is at most one bit from either, and grouping by that value finds the
same links in groups of at most 65.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.components import components
from epiframe.llm.tables import read, written

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed number; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[a:b], SEED) for a, b in zip(starts.tolist(), last)), np.uint64, len(last))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


class BKTree:
    """Numbers found again within a Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def insert(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while (distance := (value ^ node[0]).bit_count()) != 0:
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = (value, {})
                return
            node = child

    def within(self, value: int, radius: int) -> list[int]:
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            other, children = open_nodes.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(other)
            open_nodes += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        return found


def shard_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the shard's members wherever a chain of matches does; at most one for each member."""
    tree, parent = BKTree(), {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in (int(m) & 0xFFFFFFFFFFFFFFFF for m in members):
        parent[value] = value
        for other in tree.within(value, radius):
            parent[root(value)] = root(other)
        tree.insert(value)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [(signed(x), signed(root(x))) for x in parent if root(x) != x]


def _blocks(value: Column, count: int) -> Column:
    """The value's bits cut into blocks, each with its number."""
    edges = [64 * i // count for i in range(count + 1)]
    cut = [F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*[F.struct(F.lit(i).alias("block"), x.alias("bits")) for i, x in enumerate(cut)])


def links(fingerprints: DataFrame, max_bits: int = 2, shard_limit: int = 2000) -> DataFrame:
    """(a, b) links between distinct fingerprints ``fp``, enough to connect all within ``max_bits`` (1 or 2)."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    placed = fingerprints.select("fp", F.explode(_blocks(F.col("fp"), max_bits + 1)).alias("shard")).select("fp", "shard.*")
    sizes = placed.groupBy("block", "bits").count().where(F.col("count") > 1)
    shards = placed.join(sizes, ["block", "bits"])

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(members: pd.Series) -> pd.Series:
        return members.map(lambda m: [{"a": a, "b": b} for a, b in shard_links(m, max_bits)])

    small = shards.where(F.col("count") <= shard_limit).groupBy("block", "bits").agg(F.collect_list("fp").alias("members"))
    small = small.select(F.explode(linked("members")).alias("link")).select("link.*")
    single_bits = F.array(*[F.lit(int(np.uint64(1 << i).view(np.int64))) for i in range(64)])
    flipped = F.transform(single_bits, lambda bit: F.col("fp").bitwiseXOR(bit))
    large = shards.where(F.col("count") > shard_limit).select("fp").distinct()
    if max_bits == 1:
        # Of two values one bit apart, the one without the bit is reached from the other alone.
        flipped = F.filter(flipped, lambda other: F.bit_count(other) < F.bit_count("fp"))
        below = large.select(F.col("fp").alias("a"), F.explode(flipped).alias("b"))
        return small.union(below.join(large.toDF("b"), "b", "left_semi"))
    large = large.select("fp", F.explode(F.concat(F.array("fp"), flipped)).alias("between"))
    met = large.groupBy("between").agg(F.collect_list("fp").alias("members")).where(F.size("members") > 1)
    met = met.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
    return small.union(met.where(F.col("a") != F.col("b")))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2, shard_limit: int = 2000,
) -> DataFrame:
    """One row per input row: the key, its ``fingerprint`` in hex and ``component_id``.

    The component is the smallest key that a chain of fingerprints at most
    ``max_bits`` apart leads to.  Texts with no words, null ones included,
    have fingerprint zero and link like any other.  Texts shorter than a
    shingle hash as a whole.  All shingles count, repeats included.
    """

    @F.pandas_udf("long")
    def marked(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    prints = written(docs.select(F.col(key).alias("id"), marked(F.col(text)).alias("fp")), "fingerprints")
    first = written(prints.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    joined = components(links(first.select("fp"), max_bits, shard_limit))
    rooted = first.join(joined.toDF("fp", "root"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash groups over every text of ``documents``: three-word shingles, at most two bits apart."""
    return near_duplicates(read(spark, tables, "documents"))
