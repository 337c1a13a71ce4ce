"""Personal data against the same patterns applied by Python's own engine."""

from __future__ import annotations

import hashlib
import random
import re

from epiframe.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15,
            }[kind]
            out += [(kind, *m.span())] if good else []
    return out


#: Made up for the tests; none belongs to anyone.
SAMPLES = ["ann.lee@mail.example.org", "10.20.30.40", "4111 1111 1111 1111", "+44 (20) 7946-0958", "300.1.2.3", "1234-5678-9012-3456", "5500000000000004"]


def rows_of_text() -> list:
    rng = random.Random(11)
    texts = [None, "", "no data", "a@b@c.de", "x.@y-.z.", "1.2.3.4.5.6.7.8", "+1 (555) 010-9999+1 555 010 9999", "é😀 10.0.0.1 漢"]
    texts += ["".join(rng.choices("0123456789 .-+()@ab_é😀,\n", k=rng.randint(1, 60))) for _ in range(400)]
    for _ in range(300):
        texts.append(" ".join(rng.choice([*SAMPLES, "word", "call", "é", "in 2021", "v1.2.3"]) for _ in range(rng.randint(1, 12))))
    return texts + ["call +1 555 010 1234 " * 3000]


def test_spans_of_the_whole_table(spark, tmp_path):
    texts = rows_of_text()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data.document_personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id] or "")
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (texts[row.doc_id], listed, row)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in PATTERNS]
        assert not spans or set(listed.split(",")) <= set(row.spans.split(","))


def test_redaction_keeps_the_rest(spark):
    docs = spark.createDataFrame([(1, f"write to {SAMPLES[0]} or {SAMPLES[3]}, please", 7), (2, None, 7), (3, "nothing here", 7)], "doc_id long, text string, start int")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, personal_data.SpanModel()).collect()}
    assert clean == {1: "write to [EMAIL] or [PHONE], please", 2: None, 3: "nothing here"}
    assert personal_data.redact(docs.limit(0), personal_data.fit(docs.limit(0))).count() == 0


def test_phone_numbers_without_a_plus_sign(spark):
    """Learned from numbers with one; every number here is made up."""
    rng = random.Random(3)
    number = lambda: f"({rng.randint(200, 999)}) 555-0{rng.randint(100, 199)}"
    words = lambda: " ".join(rng.choices(["call", "me", "at", "noon", "or", "later", "é"], k=4))
    docs = spark.createDataFrame([(i, f"{words()} +1 {number()} {words()}", "x") for i in range(400)], "doc_id long, text string, spans string")
    model = personal_data.fit(docs)
    plain = [f"{words()} {number()} {words()}" for _ in range(50)]
    dates = [f"{words()} 20{rng.randint(10, 29)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)} {words()}" for _ in range(50)]
    odd = spark.createDataFrame(list(enumerate([*plain, *dates, "call (555) 010-1234 now", None])), "certain long, text string")
    clean = {r.certain: r.text for r in personal_data.redact(odd, model).collect()}
    assert sum("[PHONE]" in clean[i] and "555" not in clean[i] for i in range(50)) >= 48
    assert sum(clean[50 + i] == dates[i] for i in range(50)) >= 48
    assert clean[100] == "call [PHONE] now" and clean[101] is None


def test_many_spans_in_one_text(spark):
    """Time grows with the text, not with the square of its spans."""
    docs = spark.createDataFrame([(1, "call +1 555 010 1234 " * 16_000)], "doc_id long, text string")
    found = personal_data.find(docs, personal_data.SpanModel()).selectExpr("size(spans) n").first()
    assert found.n == 16_000
