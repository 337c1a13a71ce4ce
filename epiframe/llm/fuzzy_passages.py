"""Long passages that texts share with small differences, by chains of shared seeds.

A seed is a run of five words; of every few runs in a row the one with the
smallest hash is used.  Each occurrence of a seed is matched with the seed's
first occurrence in the corpus, not with all others: a passage in thousands
of texts makes as many matches as there are texts.  Pairs of seeds that lie
some thirty words apart are matched in the same way.  So texts with a whole
passage meet even where each of its lines occurs earlier on its own.  Most
seeds occur once, so all are sent only once, in packed rows for ranges of
hashes, and only matches go further.

Within a pair of texts, matches in the same order are chained at a cost that
grows with the gaps between them.  A Fenwick tree holds the best chain so far
for each place in the other text.  From each chain on, both texts are aligned
word by word in both directions, past changed words, and the longest stretch
with enough equal words is the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.packed import packed, packed_sorted, range_cuts, unpacked, unpacked_sorted
from epiframe.llm.tables import read, rows_per_batch, written

SEED_WORDS = 5
WINDOW = 5
#: Of so many runs in a row one is paired with a run that starts PAIR_GAP to PAIR_GAP + PAIR_WINDOW - 1 words later.
PAIR_WINDOW = 11
PAIR_GAP = 25
#: Cost of each word between two matches, in either text; a match earns its own words.
GAP_COST = 0.05
LAG = 100
#: Texts, or pairs of stretches, that Python gets at once.
TEXTS_AT_ONCE = 500
#: Seeds that a task packs, or compares, at once.
SEEDS_AT_ONCE = 1_500_000
#: Last bits of a seed's hash that are not sent; those left tell a range's seeds apart.
SPARE_BITS = np.uint64(12)


def word_hashes(text: str | None) -> np.ndarray:
    """32-bit hashes of the words between white space, ASCII letters in lower case."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxhash.xxh32_intdigest, found), np.uint32, len(found))


def seeds(texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Of the chosen runs of words and pairs of runs: which text, hash, first and last place; none for shorter texts."""
    # Room after each text keeps windows from reaching the next one.
    room = np.zeros(SEED_WORDS + PAIR_WINDOW, np.uint32)
    words = np.concatenate([part for text in texts for part in (text, room)])
    counts = np.array([len(text) for text in texts])
    owner = np.repeat(np.arange(len(texts)), counts + len(room))[: len(words) - SEED_WORDS + 1]
    at = np.arange(len(owner)) - (np.cumsum(counts + len(room)) - counts - len(room))[owner]
    left = counts[owner] - at - SEED_WORDS
    runs = np.zeros(len(owner), np.uint64)
    for i in range(SEED_WORDS):
        runs = (runs ^ words[i : len(runs) + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(31)
    runs[left < 0] = np.iinfo(np.uint64).max

    def smallest(window: int) -> tuple[np.ndarray, np.ndarray]:
        """The place of the smallest run in the window from each place on, and which windows lie in a text or hold all of it."""
        least, where = runs[: len(runs) - window + 1].copy(), np.arange(len(runs) - window + 1)
        for i in range(1, window):
            following = runs[i : len(least) + i]
            lower = np.flatnonzero(following < least)
            least[lower], where[lower] = following[lower], lower + i
        inside = left[: len(least)]
        return where, (inside >= window - 1) | ((at[: len(least)] == 0) & (inside >= 0))

    def distinct(places: np.ndarray) -> np.ndarray:
        return places[np.append(True, places[1:] != places[:-1])[: len(places)]]

    where, inside = smallest(WINDOW)
    places = distinct(where[inside])
    where, inside = smallest(PAIR_WINDOW)
    first = distinct(where[inside])
    first = first[left[first] >= PAIR_GAP + PAIR_WINDOW - 1]
    second = where[first + PAIR_GAP]
    pairs = (runs[first] * np.uint64(0xD6E8FEB86659FD93)) ^ runs[second]
    first, second = np.append(places, first), np.append(places, second)
    return owner[first], np.append(runs[places], pairs), at[first].astype(np.int32), at[second].astype(np.int32)


def by_range(found: list[tuple[np.ndarray, ...]], parts: int) -> pd.DataFrame:
    """Seeds (text, hash, first and last place) dealt into equal ranges of hashes: a packed row for each range, in the order of the hashes."""
    ids, hashes, at, to = (np.concatenate(v) for v in zip(*found))
    # Chosen hashes are small ones; the product spreads them evenly.
    hashes *= np.uint64(0xC2B2AE3D27D4EB4F)
    order = np.argsort(hashes)
    ids, hashes, at, length = ids[order], hashes[order], at[order], (to - at)[order]
    numbers, cuts = range_cuts(hashes, parts)
    rows = []
    for number, a, b in zip(numbers.tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
        texts, whose = np.unique(ids[a:b], return_inverse=True)
        places = np.concatenate([whose.astype(np.int32), at[a:b], length[a:b]])
        rows.append((number, packed_sorted(texts.view(np.uint64)), packed_sorted(hashes[a:b] >> SPARE_BITS), packed(places)))
    return pd.DataFrame(rows, columns=["part", "ids", "seeds", "places"])


def first_matches(rows: pd.DataFrame) -> np.ndarray:
    """Each occurrence of a seed with the seed's first one, if that is in another text: both texts, both first places, both last places."""
    ids, hashes, places = [], [], []
    for row in rows.itertuples(index=False):
        whose, at, length = unpacked(row.places, np.int32).reshape(3, -1)
        ids.append(unpacked_sorted(row.ids).view(np.int64)[whose])
        hashes.append(unpacked_sorted(row.seeds))
        places.append(np.stack([at, at + length]))
    ids, hashes, places = np.concatenate(ids), np.concatenate(hashes), np.concatenate(places, axis=1)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = order[np.append(same, False) | np.append(False, same)]
    ids, hashes, (at, to) = ids[again], hashes[again], places[:, again]
    order = np.lexsort((to, at, ids, hashes))
    ids, hashes, at, to = ids[order], hashes[order], at[order], to[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return np.stack([ids, ids[first], at, at[first], to, to[first]])[:, ids != ids[first]]


def by_text(matches: np.ndarray, parts: int) -> pd.DataFrame:
    """The matches dealt by a hash of their text: a packed row for each part."""
    part = ((matches[0].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(parts)
    order = np.lexsort((matches[2], matches[0], part))
    numbers, starts = np.unique(part[order], return_index=True)
    groups = np.split(matches[:, order], starts[1:], axis=1)
    return pd.DataFrame({"part": numbers.astype(np.int32), "matches": [packed(np.ravel(g)) for g in groups[: len(numbers)]]})


def chains(at: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(start, end, other start, other end) of the best chains of matches, in words; each match is in one chain."""
    order = np.lexsort((other, at))
    at, other = at[order].tolist(), other[order].tolist()
    rank = {p: i + 1 for i, p in enumerate(sorted(set(other)))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(at), [-1] * len(at)
    for i, (a, b) in enumerate(zip(at, other)):
        best, place = (-np.inf, -1), rank[b] - 1
        while place:
            best, place = max(best, tree[place]), place & (place - 1)
        gain = best[0] - GAP_COST * (a + b)
        score[i], before[i] = SEED_WORDS + max(gain, 0.0), best[1] if gain > 0 else -1
        entry, place = (score[i] + GAP_COST * (a + b), i), rank[b]
        while place < len(tree):
            tree[place] = max(tree[place], entry)
            place += place & -place
    used, out = [False] * len(at), []
    for last in sorted(range(len(at)), key=lambda i: -score[i]):
        if used[last]:
            continue
        first = i = last
        while i >= 0 and not used[i]:
            used[i], first, i = True, i, before[i]
        out.append((at[first], at[last] + SEED_WORDS, other[first], other[last] + SEED_WORDS))
    return out


def extended(a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
    """Steps of an alignment from the start of both stretches to the end of one, or as far as ``most`` edits lead.

    Each step is a row: words taken from ``a``, words taken from ``b``, and
    whether it is an edit.  For each number of edits and each shift of one
    stretch against the other, only the farthest word reached is kept.  Shifts
    that lie LAG words behind the best one
    are given up, so long stretches take time in proportion to their edits.
    """
    a, b = a.tolist(), b.tolist()
    ends = len(a), len(b)

    def reach(i: int, shift: int) -> int:
        last = min(ends[0], ends[1] - shift)
        while i < last and a[i] == b[i + shift]:
            i += 1
        return i

    # By shift: the word reached, the word where its equal run began, and the shift before the edit.
    turns = [{0: (reach(0, 0), 0, 0)}]
    while True:
        now = turns[-1]
        shift = max(now, key=lambda s: 2 * now[s][0] + s)
        ended = [s for s, (i, _, _) in now.items() if i == len(a) or i + s == len(b)]
        if ended or len(turns) > most:
            shift = max(ended or [shift], key=lambda s: 2 * now[s][0] + s)
            break
        front, following = 2 * now[shift][0] + shift - LAG, {}
        for s, (i, _, _) in now.items():
            if 2 * i + s >= front:
                for to, at in ((s, i + 1), (s + 1, i), (s - 1, i + 1)):
                    if to not in following or at > following[to][0]:
                        following[to] = (at, s)
        turns.append({s: (reach(i, s), i, before) for s, (i, before) in following.items()})
    kinds, counts = [], []
    for now in reversed(turns):
        i, began, before = now[shift]
        kinds += [(1, 1, 0), (int(shift <= before), int(shift >= before), 1)]
        counts += [i - began, 1]
        shift = before
    return np.repeat(np.array(kinds[:-1])[::-1], counts[:-1][::-1], axis=0)


def longest(steps: np.ndarray, least_equal: float) -> tuple[int, int]:
    """The longest range of steps whose edits are at most the allowed share of the words of the longer side."""
    best = (0, 0)
    for side in (0, 1):
        sums = np.append(0, np.cumsum((1 - least_equal) * steps[:, side] - steps[:, 2])).round(6)
        starts = np.searchsorted(-np.minimum.accumulate(sums), -sums)
        end = int(np.argmax(np.arange(len(sums)) - starts))
        best = max(best, (int(starts[end]), end), key=lambda r: r[1] - r[0])
    return best


def aligned(one: np.ndarray, other: np.ndarray, lead: tuple[int, int], min_words: int, least_equal: float) -> tuple[int, int, int, int, float]:
    """Start and end of the passage in both stretches, counted from where its chain starts, and its share of equal words.

    Changed words at its ends are left out unless the passage needs them to
    have ``min_words`` words.  Stretches with too few words in common for any
    passage are not aligned.
    """
    words, counts = np.unique(one, return_counts=True)
    others, other_counts = np.unique(other, return_counts=True)
    _, i, j = np.intersect1d(words, others, assume_unique=True, return_indices=True)
    if np.minimum(counts[i], other_counts[j]).sum() < round(least_equal * min_words, 6):
        return 0, 0, 0, 0, 0.0
    most = lambda a, b: int((1 - least_equal) * (max(len(a), len(b)) + min_words))
    before, after = (one[: lead[0]][::-1], other[: lead[1]][::-1]), (one[lead[0] :], other[lead[1] :])
    left, right = extended(*before, most(*before)), extended(*after, most(*after))
    steps = np.concatenate([left[::-1], right])
    start, end = longest(steps, least_equal)
    equal = np.flatnonzero(steps[start:end, 2] == 0) + start
    if len(equal) and steps[equal[0] : equal[-1] + 1, 0].sum() >= min_words:
        start, end = int(equal[0]), int(equal[-1]) + 1
    places = np.concatenate([[[0, 0, 0]], np.cumsum(steps, axis=0)])
    places -= places[len(left)]
    (a, b, e), (c, d, f) = places[start].tolist(), places[end].tolist()
    return a, c, b, d, 1 - (f - e) / max(c - a, d - b, 1)


def shared_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50, least_equal: float = 0.8) -> DataFrame:
    """One row per passage that a text shares with an earlier one (a smaller key): both keys, both stretches in words, ``equal``.

    A passage has at least ``min_words`` words, of which ``least_equal`` are
    the same and in the same order.  Copies are matched with the first text
    that has a seed, so all texts with a passage are connected through the
    rows.  Two texts are compared where at least two of their seeds match in
    order; a single run of five words is too common to tell.  Null, empty and short texts share nothing; rows without a key are
    left out.  Rows that repeat a key count as one text, read from either.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    # About one seed for each twelve bytes.
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (12 * SEEDS_AT_ONCE) + 1

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for batch in batches:
            if len(batch):
                owner, *rest = seeds([word_hashes(body) for body in batch["text"]])
                found.append((batch["id"].to_numpy(np.int64)[owner], *rest))
                size += len(owner)
            if size >= SEEDS_AT_ONCE:
                yield by_range(found, parts)
                found, size = [], 0
        if size:
            yield by_range(found, parts)

    def matched(rows: pd.DataFrame) -> pd.DataFrame:
        return by_text(first_matches(rows), parts)

    def chained(rows: pd.DataFrame) -> pd.DataFrame:
        found = np.concatenate([unpacked(v, np.int64).reshape(6, -1) for v in rows["matches"]], axis=1)
        found = np.concatenate([found[:4], found[[0, 1, 4, 5]]], axis=1)
        found = found[:, np.lexsort(found[::-1])]
        found = found[:, np.append(True, (found[:, 1:] != found[:, :-1]).any(axis=0))]
        starts = np.flatnonzero(np.append(True, (found[:2, 1:] != found[:2, :-1]).any(axis=0)))
        ends = np.append(starts[1:], found.shape[1])
        several = ends - starts > 1
        out = [
            (*found[:2, a].tolist(), *c)
            for a, b in zip(starts[several].tolist(), ends[several].tolist()) for c in chains(found[2, a:b], found[3, a:b]) if c[1] - c[0] > SEED_WORDS
        ]
        return pd.DataFrame(out, columns=["id", "other", "start", "end", "other_start", "other_end"])

    packs = texts.mapInPandas(dealt, "part int, ids binary, seeds binary, places binary")
    matches = packs.groupBy("part").applyInPandas(matched, "part int, matches binary")
    linked = matches.groupBy("part").applyInPandas(chained, "id long, other long, start int, end int, other_start int, other_end int")
    with rows_per_batch(spark, TEXTS_AT_ONCE):
        linked = written(linked, "chains")
    wanted = linked.select("id", "start", "end").union(linked.select("other", "other_start", "other_end")).distinct()
    wanted = wanted.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("wanted"))

    @F.pandas_udf("array<struct<start:int,end:int,lead:int,words:binary>>")
    def cut(column: pd.Series, stretches: pd.Series) -> pd.Series:
        def of(body, asked) -> list[dict]:
            words, out = word_hashes(body), []
            for s in asked:
                a, b = max(0, s["start"] - min_words), min(len(words), s["end"] + min_words)
                if s["end"] <= len(words):
                    out.append({"start": s["start"], "end": s["end"], "lead": s["start"] - a, "words": words[a:b].tobytes()})
            return out

        return pd.Series([of(b, a) for b, a in zip(column, stretches)])

    pieces = texts.join(wanted, "id").select("id", F.explode(cut("text", "wanted")).alias("p"))
    with rows_per_batch(spark, TEXTS_AT_ONCE):
        pieces = written(pieces.select("id", "p.*"), "stretches")
    pieces = pieces.groupBy("id", "start", "end").agg(F.min(F.struct("lead", "words")).alias("piece"))
    # A text has few partners but may be the partner of many, so the pairs end up dealt by their own text.
    both = linked.join(pieces.toDF("other", "other_start", "other_end", "other_piece"), ["other", "other_start", "other_end"]).join(pieces, ["id", "start", "end"])

    @F.pandas_udf("start int, end int, other_start int, other_end int, equal double")
    def compared(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        rows = [
            aligned(np.frombuffer(a.words, np.uint32), np.frombuffer(b.words, np.uint32), (a.lead, b.lead), min_words, least_equal)
            for a, b in zip(one.itertuples(), other.itertuples())
        ]
        return pd.DataFrame(rows, columns=["start", "end", "other_start", "other_end", "equal"])

    result = both.withColumn("fit", compared("piece", "other_piece")).select(
        F.col("id").cast(docs.schema[key].dataType).alias(key), (F.col("start") + F.col("fit.start")).alias("start_word"), (F.col("start") + F.col("fit.end")).alias("end_word"),
        F.col("other").alias(f"other_{key}"), (F.col("other_start") + F.col("fit.other_start")).alias("other_start_word"),
        (F.col("other_start") + F.col("fit.other_end")).alias("other_end_word"), F.col("fit.equal").alias("equal"),
    )
    result = result.where((F.col("end_word") - F.col("start_word") >= min_words) & (F.col("equal") >= least_equal - 1e-9)).distinct()
    with rows_per_batch(spark, TEXTS_AT_ONCE):
        return written(result, "passages")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that any text of ``documents`` shares with an earlier one."""
    return shared_passages(read(spark, tables, "documents"))
