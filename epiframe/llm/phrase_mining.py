"""Phrases whose words stand together more often than their parts would by chance.

Candidates are found by partitioning: the corpus is dealt into a fixed number
of shards, and each shard is mined completely with the support lowered to its
share of all words.  A phrase with enough occurrences overall has its share of
them in at least one shard, so the union of what the shards find misses none.
All of the union is then counted exactly over the whole corpus.

Blocks of texts send the numbers of their phrases in order, packed by range,
each once with its count; the range's task adds up all blocks.  A phrase that
is frequent in its group is then spelled out by the first block that holds it.

A shard grows with the corpus and is spread over tasks.  It is mined phrase
length by phrase length: a phrase is only counted if both parts that lack one
word are frequent in its shard.  Tasks look that up in a table of ``BITS`` bits
that all phrases share, so the table's size is fixed.  Two phrases on one bit
can let a rare one be counted, never a frequent one be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from epiframe.llm.packed import packed, packed_sorted, range_cuts, unpacked, unpacked_sorted
from epiframe.llm.tables import read, rows_per_batch, written

SHARDS = 16
LONGEST = 5
BLOCKS_AT_ONCE = 1
#: Texts that a task reads at once.
TEXTS_AT_ONCE = 1000
#: Words of the corpus for each range of phrase numbers; a range's task holds at most about as many numbers.
RANGE_WORDS = 2_000_000
BITS = 1 << 27
SLOT_SHIFT = 64 - 27
#: Tells the same phrase apart in different shards.
SALTS = np.array([xxhash.xxh64_intdigest(f"shard {s}") for s in range(SHARDS)], np.uint64)
#: Shards count phrases by the first 40 bits of their numbers.  That halves what is sent, and can only add candidates.
SHORTENED = np.uint64(0xFFFFFFFFFF000000)
#: Ends of a piece of text become full stops, which no word holds; tabs become spaces.
MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"......... ")


class Numbering(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def split_words(text: str | None) -> list[bytes]:
    """Words with ASCII letters in lower case, and a full stop after each piece of text."""
    return (text or "").encode("utf-8", "replace").lower().translate(MARKS).replace(b".", b" . ").split(b" ") + [b"."]


def word_blocks(docs: DataFrame, text: str, group: str, block_words: int) -> DataFrame:
    """Rows of at most about ``block_words`` words of one group: its distinct words, and the number of each word in order."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, tuple[Numbering, list[np.ndarray]]] = {}
        made, total, part = 0, 0, TaskContext.get().partitionId()

        def finished() -> Iterator[pd.DataFrame]:
            nonlocal made
            for name, (numbers, codes) in held.items():
                joined = np.concatenate(codes)
                yield pd.DataFrame({
                    "block": [(part << 32) + made], "group": [name], "shard": part % SHARDS, "n_words": int((joined > 1).sum()),
                    "words": [b"\n".join(numbers)], "codes": [packed(joined)],
                })
                made += 1

        for batch in batches:
            for name, whole in zip(batch["group"], batch["text"]):
                if name not in held:
                    held[name] = (Numbering({b"": 0, b".": 1}), [])
                numbers, codes = held[name]
                found = np.fromiter(map(numbers.__getitem__, split_words(whole)), np.int32)
                codes.append(found[found > 0])
                total += len(found)
                if total >= block_words:
                    yield from finished()
                    held, total = {}, 0
        yield from finished()

    rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"), F.col(text).alias("text"))
    return rows.mapInPandas(pack, "block long, group string, shard int, n_words long, words binary, codes binary")


def hashed(row) -> np.ndarray:
    """A number for each word of a block, distinct for each group; 0 between pieces of text."""
    start = xxhash.xxh64_intdigest(row.group)
    numbers = np.array([xxhash.xxh64_intdigest(w, start) | 1 for w in row.words.split(b"\n")], np.uint64)
    numbers[:2] = 0
    return numbers[unpacked(row.codes, np.int32)]


def longer(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Numbers of the phrases with one more word each."""
    mixed = phrases * np.uint64(0xC2B2AE3D27D4EB4F) + words
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def marked(table: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    slots = phrases >> np.uint64(SLOT_SHIFT)
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def by_range(phrases: np.ndarray, counts: np.ndarray, ranges: int, **of) -> pd.DataFrame:
    """Rows that send a block's phrases, given in order, to the ranges of their numbers."""
    parts, cuts = range_cuts(phrases, ranges)
    return pd.DataFrame({
        **{name: [value] * len(parts) for name, value in of.items()}, "part": parts,
        "phrases": [packed_sorted(phrases[a:b]) for a, b in zip(cuts, cuts[1:])], "counts": [packed(counts[a:b]) for a, b in zip(cuts, cuts[1:])],
    })


def added(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct phrases that blocks sent to a range, the place where each first stands in the rows, its total, and where each row starts."""
    sent = [unpacked_sorted(p) for p in rows["phrases"]]
    cuts = np.cumsum([0] + [len(p) for p in sent])
    found, first, places = np.unique(np.concatenate(sent), return_index=True, return_inverse=True)
    counts = np.concatenate([unpacked(c, np.int64) for c in rows["counts"]])
    return found, first, np.bincount(places, weights=counts).astype(np.int64), cuts


def shard_frequent(blocks: DataFrame, size: int, frequent: np.ndarray, least: list[int], ranges: int) -> DataFrame:
    """(phrase, shard) of the phrases of ``size`` words that occur ``least`` times in the shard, of those whose shorter parts are frequent there."""
    table = blocks.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                words = phrases = hashed(row)
                held = words != 0
                for known in range(1, size):
                    places = np.flatnonzero(held)
                    held[places] = marked(table.value, phrases[places] ^ SALTS[row.shard])
                    held, phrases = held[:-1] & held[1:], longer(phrases[:-1], words[known:])
                yield by_range(*np.unique(phrases[held] & SHORTENED, return_counts=True), ranges, shard=row.shard)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        found, _, totals, _ = added(rows)
        shard = int(rows["shard"].iloc[0])
        return pd.DataFrame({"phrase": found[totals >= least[shard]].view(np.int64), "shard": shard})

    sent = blocks.mapInPandas(count, "shard int, part long, phrases binary, counts binary")
    return sent.groupBy("shard", "part").applyInPandas(add, "phrase long, shard int")


def locally_frequent(blocks: DataFrame, support: int) -> np.ndarray:
    """Marks the union of all phrases that reach a shard's share of the support in that shard."""
    sizes = {r.shard: r.n for r in blocks.groupBy("shard").agg(F.sum("n_words").alias("n")).collect()}
    total = max(1, sum(sizes.values()))
    least = [max(1, -(-support * sizes.get(s, 0) // total)) for s in range(SHARDS)]
    ranges = -(-max(sizes.values(), default=1) // RANGE_WORDS) or 1
    salts = F.array(*[F.lit(int(s)) for s in SALTS.view(np.int64)])
    by_shard, union = np.zeros(BITS // 64, np.uint64), np.zeros(BITS // 64, np.uint64)
    for size in range(1, LONGEST + 1):
        with rows_per_batch(blocks.sparkSession, BLOCKS_AT_ONCE):
            found = written(shard_frequent(blocks, size, by_shard, least, ranges), "shard-phrases")
        keys = F.array(F.col("phrase").bitwiseXOR(salts[F.col("shard")]), F.col("phrase"))
        slots = found.select(F.posexplode(keys).alias("table", "key")).select("table", F.shiftrightunsigned("key", SLOT_SHIFT).alias("slot"))
        bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
        # At most one row for each 64 bits of the two tables.
        marks = slots.groupBy("table", F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
        number_of, at, bits = (marks[name].to_numpy() for name in ("table", "at", "bits"))
        for number, table in enumerate((by_shard, union)):
            table[at[number_of == number]] |= bits[number_of == number].view(np.uint64)
    return union


def block_phrases(row, table: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By size, the candidates in a block: their numbers in order, the word where each first starts, and how often it occurs."""
    words = phrases = hashed(row)
    held = words != 0
    for size in range(1, LONGEST + 1):
        places = np.flatnonzero(held)
        held[places] = marked(table, phrases[places])
        places = np.flatnonzero(held)
        found, first, counts = np.unique(phrases[places], return_index=True, return_counts=True)
        yield size, found, places[first], counts
        held, phrases = held[:-1] & held[1:], longer(phrases[:-1], words[size:])


def frequent_phrases(blocks: DataFrame, support: int, candidates: np.ndarray) -> DataFrame:
    """(group, size, phrase, n) of the candidates with at least ``support`` occurrences in their group."""
    table = blocks.sparkSession.sparkContext.broadcast(candidates)
    ranges = -(-(blocks.agg(F.sum("n_words")).first()[0] or 0) // RANGE_WORDS) or 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for size, found, _, counts in block_phrases(row, table.value):
                    yield by_range(found, counts, ranges, block=row.block, size=size)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        _, first, totals, cuts = added(rows)
        spelled, frequent = np.zeros(cuts[-1], np.int64), totals >= support
        spelled[first[frequent]] = totals[frequent]
        return rows[["block", "size", "part"]].assign(totals=[packed(spelled[a:b]) for a, b in zip(cuts, cuts[1:])])

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                texts, codes = row.words.decode("utf-8", "replace").split("\n"), unpacked(row.codes, np.int32)
                back = sorted(row.totals, key=lambda t: (t["size"], t["part"]))
                for size, found, starts, _ in block_phrases(row, table.value):
                    if len(found):
                        totals = np.concatenate([unpacked(t["totals"], np.int64) for t in back if t["size"] == size])
                        spans = codes[starts[totals > 0][:, None] + np.arange(size)].tolist()
                        phrase = [" ".join(map(texts.__getitem__, s)) for s in spans]
                        yield pd.DataFrame({"group": [row.group] * len(spans), "size": size, "phrase": phrase, "n": totals[totals > 0]}).astype({"group": object, "phrase": object})

    sent = blocks.mapInPandas(count, "block long, size int, part long, phrases binary, counts binary")
    totals = sent.groupBy("size", "part").applyInPandas(add, "block long, size int, part long, totals binary")
    back = totals.groupBy("block").agg(F.collect_list(F.struct("size", "part", "totals")).alias("totals"))
    return blocks.join(back, "block").mapInPandas(spell, "group string, size int, phrase string, n long")


def collocations(
    docs: DataFrame, text: str = "text", group: str = "lang", support: int = 100, most: int = 2000, block_words: int = 1_000_000,
) -> DataFrame:
    """The ``most`` best phrases of two to five words in each group.

    Words are separated by spaces and tabs, with ASCII letters in lower case;
    phrases don't reach over line breaks or any of ``.,;:!?``.  A phrase with
    ``a`` occurrences, at least ``support``, is cut into two parts with ``l``
    and ``r`` occurrences where ``score``, 1000 a n / (l r) rounded down, is
    least; ``n`` is the number of words in the group.  A phrase is left out if
    a longer one that holds it is as frequent.  Rows come with their ``rank``
    by score, then ``a``, then phrase.  Texts without a group form the group
    ``und``; null texts have no words; repeated rows count each time.
    """
    with rows_per_batch(docs.sparkSession, TEXTS_AT_ONCE):
        blocks = written(word_blocks(docs, text, group, block_words), "word-blocks")
    union = locally_frequent(blocks, support)
    with rows_per_batch(docs.sparkSession, BLOCKS_AT_ONCE):
        known = written(frequent_phrases(blocks, support, union), "frequent-phrases")
    totals = blocks.groupBy("group").agg(F.sum("n_words").alias("words"))
    phrases = known.where("size > 1").withColumn("parts", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("parts", start, length), " ")

    inner = phrases.where("size > 2").withColumn("inner_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner_size") + 1)))
    covered = inner.groupBy("group", part(F.col("start"), F.col("inner_size")).alias("phrase")).agg(F.max("n").alias("longer_n"))
    free = phrases.join(covered, ["group", "phrase"], "left").where(F.coalesce(F.col("longer_n") < F.col("n"), F.lit(True)))

    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("group", "phrase", F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    counted = (
        cuts.join(known.select("group", F.col("phrase").alias("left"), F.col("n").alias("l")), ["group", "left"])
        .join(known.select("group", F.col("phrase").alias("right"), F.col("n").alias("r")), ["group", "right"])
        .join(totals, "group")
    )
    # Decimals, because the products can pass 64 bits.
    score = F.expr("(cast(a as decimal(19,0)) * words * 1000) div (cast(l as decimal(19,0)) * r)")
    least = counted.withColumn("score", score).groupBy("group", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", "words")).alias("cut"))
    best = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = least.select("group", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select(F.col("group").alias(group), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of each language of ``documents``, of those that occur at least 100 times."""
    return collocations(read(spark, tables, "documents"))
