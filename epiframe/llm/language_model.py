"""Log-probabilities of texts under an interpolated word-pair model of the corpus.

The probability of a word mixes three estimates: how often it follows the
word before it, how often it occurs at all, and an equal share for every
word.  The mixture depends on how often the word before occurs.  Its weights
are learned by expectation-maximisation on the training words, each with its
own occurrence deleted from the counts.

Counts cover every training text.  Texts are tokenised once into blocks of
hashed words.  A block sends each word or pair it holds once, with its count,
packed by hash range; the range's task adds up all blocks and sends the
totals back.  Hashes are sent in order, as steps, and everything is stored
compressed.  So the shuffle carries a few bytes for each distinct pair of a
block, and no task holds more than a range or a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.packed import packed, packed_sorted, range_cuts, sorted_distinct, unpacked, unpacked_sorted
from epiframe.llm.tables import fold, read, rows_per_batch, written

END = np.uint64(0x9E3779B97F4A7C15)
#: Log-probabilities are counted in steps of an eighth of a power of two for the mixture weights.
STEPS = 8
#: Texts that a task reads at once.
TEXTS_AT_ONCE = 1000


def hashed_words(text: str | None) -> np.ndarray:
    """Hashes of the text's words, ASCII letters in lower case, and of its end."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    return np.append(hashes, END)


def pair_hashes(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word the word before it, the end mark before a text's first, and the hash of both."""
    before = np.empty_like(words)
    before[1:] = words[:-1]
    before[np.cumsum(sizes) - sizes] = END
    mixed = (before * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (words + (before >> np.uint64(29)))
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return before, mixed ^ (mixed >> np.uint64(32))


def word_blocks(docs: DataFrame, key: str, text: str, training: str, block_words: int) -> DataFrame:
    """Rows of about ``block_words`` words: the texts' keys, sizes and training marks, the distinct word hashes and each word's place among them."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made, held, total = 0, [], 0

        def block() -> pd.DataFrame:
            ids, marks, words = zip(*held)
            distinct, codes = np.unique(np.concatenate(words), return_inverse=True)
            return pd.DataFrame({
                "block": [TaskContext.get().partitionId() * (1 << 32) + made], "ids": [list(ids)], "n_words": [len(codes)],
                "sizes": [np.array([len(w) for w in words], np.int64).tobytes()], "training": [np.array(marks, bool).tobytes()],
                "distinct": [packed_sorted(distinct)], "codes": [packed(codes.astype(np.int32))],
            })

        for batch in batches:
            for row in batch.itertuples(index=False):
                words = hashed_words(row.text)
                held.append((row.id, row.training, words))
                total += len(words)
                if total >= block_words:
                    yield block()
                    made, held, total = made + 1, [], 0
        if held:
            yield block()

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.col(training).alias("training"))
    return rows.mapInPandas(pack, "block long, ids array<long>, n_words long, sizes binary, training binary, distinct binary, codes binary")


def opened(batches: Iterator[pd.DataFrame]) -> Iterator[SimpleNamespace]:
    """The blocks' rows one by one, with the hashes of all ``words`` in order and with the totals that came back."""
    for batch in batches:
        for row in batch.to_dict("records"):
            row["words"] = unpacked_sorted(row.pop("distinct"))[unpacked(row.pop("codes"), np.int32)]
            row["totals"] = [{**t, "totals": unpacked(t["totals"], np.int64)} for t in row.get("totals", ())]
            yield SimpleNamespace(**row)


def unpack(row) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, texts' sizes, and for each word whether it is a training word, and the pairs' hashes, of a block's row."""
    words, sizes = np.frombuffer(row.words, np.uint64), np.frombuffer(row.sizes, np.int64)
    return words, sizes, np.repeat(np.frombuffer(row.training, bool), sizes), pair_hashes(words, sizes)[1]


def corpus_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """Per block, ``unit`` (0: words, 1: pairs) and hash range, the corpus's training count of each distinct one in hash order.

    Rows with a null block hold a range's number of distinct words and its total.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in opened(batches):
            words, _, training, pairs = unpack(row)
            for unit, hashes in enumerate((words, pairs)):
                distinct = sorted_distinct(hashes)
                learned, times = np.unique(hashes[training], return_counts=True)
                counts = np.zeros(len(distinct), np.int32)
                counts[np.searchsorted(distinct, learned)] = times
                parts, cuts = range_cuts(distinct, ranges)
                yield pd.DataFrame({
                    "block": row.block, "unit": unit, "part": parts,
                    "hashes": [packed_sorted(distinct[a:b]) for a, b in zip(cuts, cuts[1:])],
                    "counts": [packed(counts[a:b]) for a, b in zip(cuts, cuts[1:])],
                })

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [unpacked_sorted(h) for h in rows["hashes"]]
        cuts = np.cumsum([0] + [len(h) for h in hashes])
        _, places = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(places, weights=np.concatenate([unpacked(c, np.int32) for c in rows["counts"]])).astype(np.int64)
        out = pd.DataFrame({"block": rows["block"].astype("Int64"), "unit": rows["unit"], "part": rows["part"], "totals": [packed(totals[places[a:b]]) for a, b in zip(cuts, cuts[1:])]})
        size = packed(np.array([(totals > 0).sum(), totals.sum()], np.int64))
        return pd.concat([out, pd.DataFrame({"block": pd.array([None], "Int64"), "unit": out["unit"].iloc[:1].values, "part": out["part"].iloc[:1].values, "totals": [size]})])

    sent = blocks.select("block", "sizes", "training", "distinct", "codes").mapInPandas(send, "block long, unit int, part long, hashes binary, counts binary")
    return sent.groupBy("unit", "part").applyInPandas(add, "block long, unit int, part long, totals binary")


def word_counts(row, slice_words: int = 1 << 18) -> Iterator[tuple[np.ndarray, ...]]:
    """Of a block, in slices of whole texts: ids, sizes, and for each word its training mark and the counts of itself, of the word before and of both.

    Only the distinct words and pairs are held for the whole block.
    """
    words, sizes, training, pairs = unpack(row)
    totals = [np.frombuffer(b"".join(t["totals"] for t in sorted((t for t in row.totals if t["unit"] == unit), key=lambda t: t["part"])), np.int64) for unit in (0, 1)]
    distinct = sorted_distinct(words), sorted_distinct(pairs)
    ends = np.cumsum(sizes)
    texts = np.append(np.flatnonzero(np.diff(ends // slice_words, prepend=0)), len(sizes))
    for first, last in zip(np.append(0, texts), texts):
        if first == last:
            continue
        part = slice(ends[first] - sizes[first], ends[last - 1])
        own, both = (t[np.searchsorted(d, hashes[part])] for t, d, hashes in zip(totals, distinct, (words, pairs)))
        # A text's first word follows the end mark, which is also every text's last word.
        before = np.append(own[-1], own[:-1])
        yield row.ids[first:last], sizes[first:last], training[part], own, before, both


def frequency_class(count: np.ndarray) -> np.ndarray:
    """Powers of two of the context's count, from 0 for contexts not seen."""
    return np.frexp(np.maximum(count, 0).astype(float))[1]


def fit_weights(cells: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Mixture weights per frequency class by expectation-maximisation.

    ``cells`` has rows of class, three estimates and how many words they stand for.
    """
    classes = cells[:, 0].astype(int)
    weights = np.full((64, 3), 1 / 3)
    for _ in range(rounds):
        parts = weights[classes] * cells[:, 1:4]
        parts *= (cells[:, 4] / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(classes, parts[:, i], 64) for i in range(3)], axis=1) + 0.1
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def log_probabilities(
    docs: DataFrame, key: str = "doc_id", text: str = "text", training: str = "training", block_words: int = 1_000_000, range_pairs: int = 2_000_000,
) -> DataFrame:
    """One row per input row: the key, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the words and the end of the text, so an empty or null text
    has one.  ``n_known`` are those seen in training rows, ``train_tokens``
    all tokens of those.  ``base_score`` uses single words with 0.1 added to
    each count; ``score`` is the mixture.  Both are sums of base-10
    logarithms.  Without training rows all tokens are equally likely.
    """
    with rows_per_batch(docs.sparkSession, TEXTS_AT_ONCE):
        stored = written(word_blocks(docs, key, text, training, block_words), "word-blocks")
    with rows_per_batch(docs.sparkSession, 1):
        return written(_scored(stored, key, range_pairs), "log-probabilities")


def _scored(blocks: DataFrame, key: str, range_pairs: int) -> DataFrame:
    """The scores of all texts in the blocks.  Run it with one block in each Arrow batch."""
    size = blocks.agg(F.sum("n_words")).first()[0] or 0
    totals = written(corpus_counts(blocks, max(1, -(-size // range_pairs))), "word-counts")
    ends = totals.where(F.col("block").isNull() & (F.col("unit") == 0)).select("totals")

    def add_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = np.array([unpacked(t, np.int64) for t in batch["totals"]]).reshape(-1, 2).sum(axis=0)
            yield pd.DataFrame({"distinct": [both[0]], "total": [both[1]]})

    vocabulary, total = (int(x or 0) for x in ends.mapInPandas(add_ends, "distinct long, total long").agg(F.sum("distinct"), F.sum("total")).first())
    back = totals.where(F.col("block").isNotNull()).groupBy("block").agg(F.collect_list(F.struct("unit", "part", "totals")).alias("totals"))
    joined = blocks.join(back, "block")

    def held_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in opened(batches):
            for _, _, train, own, before, both in word_counts(row):
                own, before, both = own[train] - 1, before[train] - 1, both[train] - 1
                level = lambda part, whole: np.where(part > 0, np.round(STEPS * np.log2(np.maximum(part, 1) / np.maximum(whole, 1))), 1).astype(np.int64)
                # Levels lie between -512 and 1, so a cell fits one number.
                cells = (frequency_class(before).astype(np.int64) << 20) + (level(both, before) + 512 << 10) + level(own, total - 1) + 512
                found, counts = np.unique(cells, return_counts=True)
                yield pd.DataFrame({"class": found >> 20, "pair": (found >> 10 & 1023) - 512, "word": (found & 1023) - 512, "n": counts})

    cells = joined.mapInPandas(held_out, "class long, pair long, word long, n long").groupBy("class", "pair", "word").agg(F.sum("n")).collect()
    table = np.array([tuple(c) for c in cells], float).reshape(-1, 4)
    chance = lambda steps: np.where(steps > 0, 0, np.exp2(steps / STEPS))
    even = 1 / (vocabulary + 1)
    weights = fit_weights(np.column_stack([table[:, 0], chance(table[:, 1]), chance(table[:, 2]), np.full(len(table), even), table[:, 3]]))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in opened(batches):
            for ids, sizes, _, own, before, both in word_counts(row):
                mix = weights[frequency_class(before)]
                chances = mix[:, 0] * both / np.maximum(before, 1) + mix[:, 1] * own / max(total, 1) + mix[:, 2] * even
                base = np.log10((own + 0.1) / (total + 0.1 * (vocabulary + 1)))
                starts = np.cumsum(sizes) - sizes
                yield pd.DataFrame({
                    "id": pd.array(list(ids), "Int64"), "n_tokens": sizes, "n_known": np.add.reduceat((own > 0).astype(np.int64), starts),
                    "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(np.log10(chances), starts),
                })

    scored = joined.mapInPandas(judge, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_log_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all ``documents``, learned from nine of ten folds."""
    docs = read(spark, tables, "documents").withColumn("training", fold("doc_id", 10) != 0)
    held = (fold("doc_id", 10) == 0).alias("held_out")
    return log_probabilities(docs).select("doc_id", held, "n_tokens", "n_known", "train_tokens", "base_score", "score")
