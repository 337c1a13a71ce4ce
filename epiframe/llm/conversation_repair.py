"""Repairing the structure of conversations at the least cost.

A well-formed conversation is empty, or an optional ``system`` message followed
by pairs of ``user`` and ``assistant`` messages, none blank, repeated or cut
short.  Each message is kept, given another role or deleted, and empty ones can
be inserted.  The cheapest way is a lightest derivation: an item says how many
messages are done and who spoke last, each edit derives a further item, and an
agenda gives out the items by (cost, audit), where the audit holds the edits'
initials.  An edit never makes either of them smaller, so an item is final when
it is given out first.

Only a few bytes of each message take part.  They are cut into pieces of at
most ``PIECE`` messages, so a conversation of any length is spread over tasks.
A piece's derivations start from each speaker that may come before it.  One
small step for each piece then picks those that fit together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.llm.tables import written

#: A piece has up to 512 messages.
PIECE_BITS = 9
#: Who may speak after whom, by initials: system, user and assistant; "-" is the start.
FOLLOWERS = {"-": "su", "s": "u", "u": "a", "a": "u"}
#: The role that an inserted or renamed message gets.
NEXT = {"-": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
RENAME, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
#: What has to be inserted if the last message is this speaker's.
ENDINGS = {"-": "", "a": "", "u": "I", "s": "II"}


def edits(last: str, message: str) -> Iterator[tuple[int, str, str]]:
    """(cost, audit, speaker) of each way to deal with a message after speaker ``last``.

    ``message`` is the role's initial, a capital if the text is cut short, or
    "x" if it must go.  Inserting comes first only where deleting does not
    follow, because the other order has the smaller audit.
    """
    yield DELETE, "D", last
    if message == "x":
        return
    extra = CUT_SHORT if message.isupper() else 0
    for cost, audit, before in ((0, "", last), (INSERT, "I", NEXT[last])):
        if message.lower() in FOLLOWERS[before]:
            yield cost + extra, audit + "K", message.lower()
        yield cost + extra + RENAME, audit + "R", NEXT[before]


def lightest(messages: str, start: str) -> dict[str, tuple[int, str]]:
    """For each speaker that can come last, the least (cost, audit) of editing the messages after speaker ``start``."""
    agenda, final, found = [(0, "", 0, start)], set(), {}
    while agenda:
        cost, audit, done, last = heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        if done == len(messages):
            found[last] = (cost, audit)
            continue
        for extra, letters, speaker in edits(last, messages[done]):
            if (done + 1, speaker) not in final:
                heappush(agenda, (cost + extra, audit + letters, done + 1, speaker))
    return found


def joined_pieces(pieces: list[list[tuple[str, str, int]]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Total cost, the audit's ending, and for each piece the speakers before and at its end.

    A piece lists (start, end, cost) of its derivations in the order of their
    audits.  Two ways to the same place that differ in their audits differ
    before either ends, so their order there holds for all that follows.
    """
    best, steps = {"-": (0, 0)}, []
    for options in pieces:
        reached: dict[str, tuple[int, int, int, str]] = {}
        for order, (start, end, cost) in enumerate(options):
            if start in best:
                way = (best[start][0] + cost, best[start][1], order, start)
                reached[end] = min(reached.get(end, way), way)
        places = {end: place for place, end in enumerate(sorted(reached, key=lambda e: reached[e][1:3]))}
        best = {end: (way[0], places[end]) for end, way in reached.items()}
        steps.append({end: way[3] for end, way in reached.items()})
    cost, _, last = min((cost + INSERT * len(ENDINGS[end]), order, end) for end, (cost, order) in best.items())
    ends = [last]
    for step in reversed(steps):
        ends.append(step[ends[-1]])
    ends.reverse()
    return cost, ENDINGS[last], list(zip(ends, ends[1:]))


def edited(last: str, messages: str, audit: str) -> list[tuple[int, int, bool, str | None]]:
    """The messages after the edits of ``audit``: (place of the message edited, step there, is it that message, new role)."""
    rows, done, step = [], 0, 0
    for letter in audit:
        if letter in "IR":
            last = NEXT[last]
            rows.append((min(done, len(messages) - 1), step, letter == "R", ROLES[last]))
        elif letter == "K":
            last = messages[done].lower()
            rows.append((done, step, True, None))
        done, step = (done, step + 1) if letter == "I" else (done + 1, 0 if done + 1 < len(messages) else step + 1)
    return rows


class Repair(NamedTuple):
    """``report``: one row per conversation; ``messages``: the repaired ones, ordered by ``place`` and ``step``."""

    report: DataFrame
    messages: DataFrame


def _ways(messages: pd.Series, opens: pd.Series) -> pd.Series:
    """All derivations over a piece in the order of their audits; the first piece of a conversation has one start."""
    found = []
    for codes, first in zip(messages, opens):
        ways = [(start, end, *way) for start in ("-" if first else FOLLOWERS) for end, way in lightest(codes, start).items()]
        found.append([dict(zip(("start", "end", "cost", "audit"), way)) for way in sorted(ways, key=lambda w: w[3])])
    return pd.Series(found, dtype=object)


def _route(ways: pd.Series, speakers: pd.Series) -> pd.DataFrame:
    rows = []
    for pieces, said in zip(ways, speakers):
        cost, ending, spans = joined_pieces([[(w[0], w[1], int(w[2:])) for w in piece.split(",")] for piece in pieces])
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
        rows.append((cost, ending, illegal, [{"start": a, "end": b} for a, b in spans]))
    return pd.DataFrame(rows, columns=["cost", "ending", "illegal", "spans"])


def _edited(start: pd.Series, messages: pd.Series, audit: pd.Series) -> pd.Series:
    rows = [[dict(zip(("at", "step", "own", "role"), row)) for row in edited(*piece)] for piece in zip(start, messages, audit)]
    return pd.Series(rows, dtype=object)


def _judged(given: DataFrame) -> DataFrame:
    """Each message without its text: the first of its faults (blank, duplicate, truncated) and its speaker's initial."""
    shown = F.rtrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    own = F.when(shown == "", "blank").when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    rows = given.select(
        "id", "turn", "row", own.alias("own"), F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("speaker"),
        F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256).alias("content"),
    )
    repeated = rows.groupBy("id", "content").agg(F.min(F.struct("turn", "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = F.col("first.row") != F.col("row")
    fault = F.when(F.col("own") == "blank", "blank").when(again, "duplicate").otherwise(F.col("own"))
    return rows.join(repeated, ["id", "content"], "left").select("id", "turn", "row", "speaker", fault.alias("fault"))


def repair(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repair:
    """The faults of each conversation and its messages after the cheapest edits.

    Messages are taken by turn, those without one first and equal turns in
    the order of the input.  A message's first fault counts: blank, duplicate
    (role and text stood earlier), truncated (no mark of a sentence's end).
    Keeping is free; a new role costs 3, deleting 4, inserting 3, and a
    truncated message that stays 3 more.  Blank and duplicate ones must go.
    Of equally cheap audits the smallest in ASCII order is taken.

    The report has ``gaps`` (turns missing between the first and last one),
    the number of each fault, ``illegal`` (neighbours whose roles may not
    follow each other), ``cost`` and ``audit``.  A null role or text counts
    as empty, and an empty role is nobody's.  Messages without a key form one
    conversation.  An empty table has no conversations.
    """
    ways_of = F.pandas_udf(_ways, "array<struct<start:string,end:string,cost:long,audit:string>>")
    route_of = F.pandas_udf(_route, "cost long, ending string, illegal long, spans array<struct<start:string,end:string>>")
    edited_rows = F.pandas_udf(_edited, "array<struct<at:int,step:int,own:boolean,role:string>>")
    given = written(conversations.select(
        F.struct(F.col(key).alias("key")).alias("id"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"),
    ), "messages")
    ordered = _judged(given).repartitionByRange("id", "turn", "row").sortWithinPartitions("id", "turn", "row")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("speaker")).otherwise(F.col("speaker"))
    placed = written(ordered.select("*", code.alias("code"), F.monotonically_increasing_id().alias("place")), "placed-messages")

    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = placed.groupBy("id").agg(
        F.min("place").alias("opening"), F.coalesce(turns, F.lit(0)).alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
    )
    letters = lambda field: F.array_join(F.transform("messages", lambda m: m[field]), "").alias(f"{field}s")
    pieces = (
        placed.groupBy("id", F.shiftright("place", PIECE_BITS).alias("piece"))
        .agg(F.sort_array(F.collect_list(F.struct("place", "row", "speaker", "code"))).alias("messages"))
        .join(faults.select("id", "opening"), "id")
        .select("id", "piece", letters("speaker"), letters("code"), F.transform("messages", lambda m: F.struct(m["place"], m["row"])).alias("rows"), "opening")
    )
    opens = F.col("rows")[0]["place"] == F.col("opening")
    pieces = written(pieces.select("id", "piece", "speakers", "codes", "rows", ways_of("codes", opens).alias("ways")), "message-pieces")

    brief = F.array_join(F.transform("ways", lambda w: F.concat(w["start"], w["end"], w["cost"])), ",")
    whole = pieces.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("piece", brief.alias("ways"), "speakers"))).alias("pieces"))
    routes = written(whole.select("id", "pieces.piece", route_of(F.col("pieces.ways"), F.array_join("pieces.speakers", "")).alias("route")), "routes")
    spans = routes.select("id", F.size("piece").alias("n"), "route.ending", F.posexplode(F.arrays_zip("piece", "route.spans")).alias("at", "span"))
    spans = spans.select("id", "span.piece", "span.spans.*", F.when(F.col("at") == F.col("n") - 1, F.col("ending")).otherwise("").alias("ending"))
    chosen = F.filter("ways", lambda w: (w["start"] == F.col("start")) & (w["end"] == F.col("end")))[0]["audit"]
    edited_pieces = written(pieces.join(spans, ["id", "piece"]).select("id", "piece", "start", "codes", "rows", F.concat(chosen, "ending").alias("audit")), "edited-pieces")

    audits = edited_pieces.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("piece", "audit"))).alias("audits"))
    report = (
        faults.join(routes.select("id", "route.illegal", "route.cost"), "id").join(audits, "id")
        .select(F.col("id.key").alias(key), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.array_join("audits.audit", "").alias("audit"))
    )
    kept = edited_pieces.select("id", "rows", F.explode(edited_rows("start", "codes", "audit")).alias("to"))
    kept = kept.select(F.col("id.key").alias(key), F.col("rows")[F.col("to.at")].alias("from"), "to.*").select(key, "from.place", "step", "from.row", "own", F.col("role").alias("new"))
    own = kept.where("own").join(given.select("row", F.col("role").alias("old"), "text"), "row")
    own = own.select(key, "place", "step", F.coalesce("new", "old").alias("role"), "text")
    inserted = kept.where("not own").select(key, "place", "step", F.col("new").alias("role"), F.lit("").alias("text"))
    return Repair(report, own.union(inserted))


def transcript_digests(messages: DataFrame, key: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read in order as a stream, so no conversation is held in memory."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            done = []
            for one, line in zip(batch["key"], batch["line"]):
                if state is None or one != now:
                    if state is not None:
                        done.append((now, state.hexdigest()))
                    now, state = one, hashlib.sha256(line.encode("utf-8", "replace"))
                else:
                    state.update(b"\n" + line.encode("utf-8", "replace"))
            yield pd.DataFrame(done, columns=["key", "digest"])
        if state is not None:
            yield pd.DataFrame([(now, state.hexdigest())], columns=["key", "digest"])

    lines = messages.select(F.coalesce(F.to_json(F.struct(F.col(key).alias("key"))), F.lit("")).alias("key"), F.col(key).alias("id"), "place", "step", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("key").sortWithinPartitions("key", "place", "step").select("key", "line")
    made = lines.mapInPandas(digest, "key string, digest string")
    return made.select(F.from_json("key", f"key {messages.schema[key].dataType.simpleString()}")["key"].alias(key), F.col("digest").alias("repaired_sha256"))


def repair_summary(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """The report of ``repair`` with a digest of each repaired conversation; one without messages has that of an empty text."""
    fixed = repair(conversations, key)
    digests = transcript_digests(fixed.messages, key)
    same = fixed.report[key].eqNullSafe(digests[key])
    return fixed.report.join(digests, same, "left").drop(digests[key]).withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
