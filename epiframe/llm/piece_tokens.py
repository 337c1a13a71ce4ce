"""Encoding texts with a SentencePiece vocabulary of the merge type, and decoding them again.

A word is cut into symbols, one for each character.  An agenda holds all pairs
of adjacent symbols that form a piece of the vocabulary.  The pair with the
best score is joined first, the leftmost of equals, and its new neighbours
enter the agenda, until no pair is left.  Characters outside the vocabulary
become one piece for each of their bytes.

No piece reaches over the start of a word, so words are encoded one by one and
remembered.  Short words share an agenda in arrays, which gives out the best
pair of each of them at once; a long word has a heap of its own.  In every
Arrow batch the ``sentencepiece`` library encodes and decodes the words
that are new, and each row says whether it agrees on all of its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from epiframe.llm.tables import read

SPACE = "▁"
#: Words remembered by a task, characters encoded at a time, and the longest word that shares an agenda.
WORDS_KEPT = 600_000
PORTION = 2_000_000
LONGEST_SHORT = 64
NO_RANK = 1 << 40


def joined_symbols(word: str, ranks: dict[str, int]) -> list[str]:
    """The word's symbols after joining adjacent ones that form a piece: the piece of least rank first, leftmost of equals."""
    symbols, end, rank_of = list(word), len(word), ranks.get
    after, before = list(range(1, end + 1)), list(range(-1, end))
    # An entry is one number, ordered by rank and then by place.
    agenda = [rank * end + at for at, rank in enumerate(map(rank_of, map(add, word, word[1:]))) if rank is not None]
    heapify(agenda)
    while agenda:
        rank, left = divmod(heappop(agenda), end)
        right = after[left]
        if right == end or not (own := symbols[left]) or rank_of(piece := own + symbols[right]) != rank:
            continue  # one of the two has been joined to another symbol since
        symbols[left], symbols[right] = piece, ""
        after[left] = following = after[right]
        before[following] = left
        if following < end and (rank := rank_of(piece + symbols[following])) is not None:
            heappush(agenda, rank * end + left)
        if left and (rank := rank_of(symbols[before[left]] + piece)) is not None:
            heappush(agenda, rank * end + before[left])
    return [s for s in symbols if s]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places from each start on, so many of each."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class PieceCoder:
    """Encodes and decodes with the vocabulary of a serialised SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        pieces = [library.id_to_piece(i) for i in ids]
        self.single_bytes = {int(pieces[i][1:-1], 16): i for i in ids if library.is_byte(i)}
        self.plain = plain = {pieces[i]: i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        if len(self.single_bytes) < 256 or any(map(library.is_unused, ids)):
            raise ValueError("the vocabulary needs a piece for every byte and no unused pieces")
        scores = {piece: library.get_score(i) for piece, i in plain.items()}
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: places[score] for piece, score in scores.items()}
        self.written = [bytes([int(pieces[i][1:-1], 16)]) if library.is_byte(i) else pieces[i].replace(SPACE, " ").encode() if pieces[i] in plain else b"" for i in ids]
        self.starts_with_space = library.normalize("x") == SPACE + "x"
        across = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in plain)
        self.parts = re.compile("(?s).+" if across else f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.forget()

        # A symbol's number is its piece's, or for a character that is no piece its code point above all pieces.
        self.size = len(pieces)
        self.characters = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in plain.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        number = lambda part: plain.get(part, int(self.characters[ord(part)]) if len(part) == 1 else None)
        pairs = [
            (left << 21 | right, self.ranks[piece], i) for piece, i in plain.items() for cut in range(1, len(piece))
            if (left := number(piece[:cut])) is not None and (right := number(piece[cut:])) is not None
        ]
        self.pairs, self.pair_ranks, self.joined = np.array(sorted(pairs) + [(1 << 62, NO_RANK, 0)], np.int64).T.copy()

    def _pair(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the pieces that adjacent symbols of one word form, and their numbers."""
        keys = left << 21 | right
        at = np.searchsorted(self.pairs, keys)
        return np.where((self.pairs[at] == keys) & together, self.pair_ranks[at], NO_RANK), self.joined[at]

    def split(self, text: str) -> list[str]:
        """The words of a normalised text, each with the spaces before it."""
        return self.parts(text)

    def forget(self) -> None:
        """Forgets all words.  A known word has a number; its ids lie in ``ids`` from ``starts`` on."""
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.agreed = np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, bool)

    def _short_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all words after all joins, and how many each word has."""
        symbols = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        following = lambda x: np.append(x[1:], -1)
        ranks, pieces = self._pair(symbols, following(symbols), word == following(word))
        finished = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            finished.append((word[best == NO_RANK], symbols[best == NO_RANK]))
            open_ = best < NO_RANK
            word, symbols, ranks, pieces, best = (x[open_] for x in (word, symbols, ranks, pieces, best))
            hits = np.flatnonzero(ranks == best)
            if not len(hits):
                break
            hits = hits[np.append(True, word[hits[1:]] != word[hits[:-1]])]
            symbols[hits] = pieces[hits]
            stays = np.ones(len(word), bool)
            stays[hits + 1] = False
            word, symbols, ranks, pieces = (x[stays] for x in (word, symbols, ranks, pieces))
            hits -= np.arange(len(hits))
            for at in (hits, hits[hits > 0] - 1):
                after = np.minimum(at + 1, len(word) - 1)
                ranks[at], pieces[at] = self._pair(symbols[at], symbols[after], (word[at] == word[after]) & (at != after))
        word, symbols = (np.concatenate(x) for x in zip(*finished))
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(words))

    def learn(self, words: set[str]) -> None:
        """Encodes words that are not known yet, and has the library check them."""
        new = [w for w in words if w not in self.known]
        if not new:
            return
        long = [w for w in new if len(w) > LONGEST_SHORT]
        new = [w for w in new if len(w) <= LONGEST_SHORT] + long if long else new
        short = len(new) - len(long)
        symbols, sizes = self._short_words(new[:short]) if short else (self.ids[:0], self.ids[:0])
        for word in long:
            own = np.array([self.plain.get(s, self.size + ord(s[0])) for s in joined_symbols(word, self.ranks)])
            symbols, sizes = np.append(symbols, own), np.append(sizes, len(own))
        odd = np.flatnonzero(symbols >= self.size)
        if len(odd):  # characters that are no pieces are spelled by their bytes
            spelled = [list(map(self.single_bytes.__getitem__, chr(s - self.size).encode())) for s in symbols[odd].tolist()]
            lengths = np.ones(len(symbols), np.int64)
            lengths[odd] = list(map(len, spelled))
            word, places = np.repeat(np.arange(len(new)), sizes), np.repeat(symbols >= self.size, lengths)
            symbols, sizes = np.repeat(symbols, lengths), np.bincount(word, lengths, len(new)).astype(np.int64)
            symbols[places] = list(chain.from_iterable(spelled))

        theirs = self.library.encode([w.replace(SPACE, " ")[self.starts_with_space :] for w in new], num_threads=1)
        ends = np.cumsum(sizes)
        agreed = np.fromiter((w == SPACE for w in new), bool, len(new))  # the library takes a lone space for an empty text
        same = np.flatnonzero(np.fromiter(map(len, theirs), np.int64, len(new)) == sizes)
        flat = np.fromiter(chain.from_iterable(theirs[i] for i in same.tolist()), np.int64)
        agreed[same] = np.logical_and.reduceat(flat == symbols[spans(ends[same] - sizes[same], sizes[same])], np.cumsum(sizes[same]) - sizes[same])

        if self.library.decode(symbols.tolist()) != self.decode(symbols.tolist()):
            agreed[:] = False

        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.starts = np.append(self.starts, self.starts[-1] + ends)
        self.ids, self.agreed = np.append(self.ids, symbols), np.append(self.agreed, agreed)

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], bool]]:
        """The ids of each text, and whether the library agrees on all its words."""
        if len(self.known) > WORDS_KEPT:
            self.forget()
        split = [self.split(self.library.normalize(text)) for text in texts]
        self.learn(set(chain.from_iterable(split)))
        for words in split:
            numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            starts = self.starts[numbers]
            yield self.ids[spans(starts, self.starts[numbers + 1] - starts)].tolist(), bool(self.agreed[numbers].all())

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.starts_with_space and text.startswith(" ") else text


@lru_cache(1)
def coder_of(model: bytes) -> PieceCoder:
    """The coder of a model, built once in each Python worker."""
    return PieceCoder(model)


def portions(texts: pd.Series, characters: int) -> Iterator[list[str]]:
    """The texts in order, in lists of about so many characters; nulls as empty texts."""
    held, total = [], 0
    for text in texts:
        held.append(text or "")
        total += len(held[-1])
        if total >= characters:
            yield held
            held, total = [], 0
    if held:
        yield held


def piece_tokens(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key, its ``ids``, the text ``decoded`` from them, and ``agrees``.

    ``agrees`` is true if the sentencepiece library gives each of the text's
    words the same ids and decodes them alike.  Null texts count as empty
    ones, which have no ids.  Repeated rows are encoded each by itself.  No
    begin or end ids are added.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("ids array<int>, decoded string, agrees boolean")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = coder_of(shared.value)
        for batch in batches:
            for texts in portions(batch, PORTION):
                rows = [(np.array(ids, np.int32), coder.decode(ids), agrees) for ids, agrees in coder.encode(texts)]
                yield pd.DataFrame(rows, columns=["ids", "decoded", "agrees"])

    return docs.select(F.col(key), coded(F.col(text)).alias("coded")).select(key, "coded.*")


def document_piece_tokens(spark: SparkSession, tables: str, model_file: str | None = None) -> DataFrame:
    """Number of tokens of every text of ``documents``, and digests of its ids and of the decoded text.

    ``model_file`` defaults to the 32,000-piece vocabulary in ``TOKENIZER_DIR``.
    It is read once, on the machine that starts the job.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        coded = piece_tokens(read(spark, tables, "documents"), file.read())
    listed = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "agrees",
    )
