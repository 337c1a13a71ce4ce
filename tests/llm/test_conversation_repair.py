"""Conversation repair: the cheapest edits equal those of a search over all edits, however the messages are cut.

All messages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from epiframe.llm import conversation_repair
from epiframe.llm.conversation_repair import ENDINGS, FOLLOWERS, joined_pieces, lightest, repair, repair_summary

ROLES = {"u": "user", "a": "assistant", "s": "system", "o": "tool"}


def all_repairs(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """The least (cost, audit, transcript) over every way to edit (role, text) rows, with one or two inserted at each place."""
    seen, best = set(), None
    choices = []
    for role, text in rows:
        shown = text.rstrip(" \t\n\x0b\x0c\r")
        must_go = not shown or (role, text) in seen
        seen.add((role, text))
        extra = 0 if shown.endswith((".", "!", "?")) else 3
        ways = [("D", 4, None)]
        if not must_go:
            ways += [("K", extra, (role, text)), ("R", extra + 3, ("user", text)), ("R", extra + 3, ("assistant", text))]
        choices.append(ways)
    speakers = ("user", "assistant")
    one = [(), *itertools.product(speakers)]
    two = [*one, *itertools.product(speakers, repeat=2)]
    for ways in itertools.product(*choices):
        for added in itertools.product(*[two if len(rows) < 3 else one] * len(rows), two):
            audit, cost, out = "", 0, []
            for roles, way in itertools.zip_longest(added, ways):
                audit, cost = audit + "I" * len(roles), cost + 3 * len(roles)
                out += [(r, "") for r in roles]
                if way:
                    audit, cost = audit + way[0], cost + way[1]
                    out += [way[2]] if way[2] else []
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                found = (cost, audit, "\n".join(f"{r}:{t}" for r, t in out))
                best = min(best, found) if best else found
    return best


def made_rows(rng: random.Random, size: int) -> list[tuple[str, str]]:
    texts = ["Yes.", "No!", "cut sho", " ", "", "Well?\n", "Fine. "]
    return [(rng.choice(["user", "assistant", "system", "tool", "user", "assistant", ""]), rng.choice(texts)) for _ in range(size)]


def test_equals_a_search_over_all_edits(spark):
    rng = random.Random(3)
    talks = {k: made_rows(rng, rng.randint(1, 3)) for k in range(60)} | {900: [("user", "Yes."), ("assistant", "No!"), ("user", "Fine.")]}
    rows = [(k, t if k % 7 else None, role, text, 0) for k, talk in talks.items() for t, (role, text) in enumerate(talk)]
    got = repair_summary(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int").coalesce(1)).collect()
    assert len(got) == len(talks)
    for r in got:
        cost, audit, transcript = all_repairs(talks[r.conv_id])
        assert (r.cost, r.audit) == (cost, audit), talks[r.conv_id]
        assert r.repaired_sha256 == hashlib.sha256(transcript.encode()).hexdigest(), talks[r.conv_id]


def test_pieces_fit_together():
    """Cutting the messages anywhere gives the cost and audit of the uncut ones."""
    rng = random.Random(4)
    for _ in range(300):
        codes = "".join(rng.choices("suaoxSUAO", k=rng.randint(1, 12)))
        whole = min((cost + 3 * len(ENDINGS[end]), audit + ENDINGS[end]) for end, (cost, audit) in lightest(codes, "-").items())
        cuts = sorted({0, len(codes), *(rng.randrange(len(codes)) for _ in range(3))})
        pieces = [
            sorted(((s, e, c, a) for s in FOLLOWERS for e, (c, a) in lightest(codes[x:y], s).items()), key=lambda w: w[3])
            for x, y in itertools.pairwise(cuts)
        ]
        cost, ending, spans = joined_pieces([[w[:3] for w in ways] for ways in pieces])
        audit = "".join(next(w[3] for w in ways if w[:2] == span) for ways, span in zip(pieces, spans)) + ending
        assert (cost, audit) == whole, codes


@pytest.mark.parametrize("bits", [2, 9])
def test_long_conversation_and_odd_rows(spark, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", bits)
    long = [(1, t, "user" if t % 2 == 0 else "assistant", f"Line {t}.") for t in range(3000) if t != 1001]
    odd = [(None, 5, "user", "Hello."), (None, 3, "assistant", None), (2, None, None, None), (2, None, "user", "x" * 100_000), (3, 1, "user", "Hi."), (3, 1, "user", "Hi.")]
    docs = spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r.asDict() for r in repair_summary(docs).collect()}
    assert set(got) == {1, 2, 3, None}
    assert got[1]["gaps"] == 1 and got[1]["illegal"] == 1 and got[1]["cost"] == 3
    assert got[1]["audit"] == "K" * 1001 + "I" + "K" * 1998
    assert (got[None]["gaps"], got[None]["blank"], got[None]["audit"]) == (1, 1, "DKI")
    assert (got[2]["gaps"], got[2]["blank"], got[2]["truncated"], got[2]["audit"]) == (0, 1, 1, "DD")
    assert (got[3]["duplicate"], got[3]["illegal"], got[3]["audit"]) == (1, 1, "KDI")
    fixed = repair(docs.where("conv_id = 3")).messages.orderBy("place", "step").collect()
    assert [(r.role, r.text) for r in fixed] == [("user", "Hi."), ("assistant", "")]
    assert repair_summary(docs.limit(0)).count() == 0
