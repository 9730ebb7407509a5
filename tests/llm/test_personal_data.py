"""Spans of personal data against plain regular expressions. All data here is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

from postpulse.llm.personal_data import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    double = lambda d: d * 2 - 9 if d > 4 else d * 2
    return sum(double(int(d)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_base_spans(spark):
    rng = random.Random(8)
    parts = ["a@b.co", "x.y+z@mail-1.example.org", "@", ".", "_c@d.ef", "10.0.0.1", "300.1.2.3", "1.2.3.4.5", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+49 (30) 1234-567", "+1+2 3456789", " ", " ", "é𝒳", "\n", "call ", "0255.1.1.1", "12345678901234567890",
             "5500000000000004", "7", "%", "-"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([1, 4, 12, 60]))) for _ in range(500)]
    texts += ["", "9" * 2000, "a." * 1000 + "@b" + ".c" * 1000, "+1" * 5000]
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, email string, spans int")
    found = {r.doc_id: r for r in personal_data(table).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert found[i].spans.startswith(listed), text
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [found[i][f"n_{kind}"] for kind in PLAIN] == [sum(s[0] == kind for s in spans) for kind in PLAIN]


def test_very_long_runs(spark):
    """Runs that a plain pattern would read again from each of their characters."""
    table = spark.createDataFrame([(1, "9" * 300_000), (2, "a." * 200_000), (3, "a" * 300_000 + "@b" + ".c" * 200_000)], "doc_id long, text string")
    assert sorted((r.doc_id, r.spans) for r in personal_data(table).collect()) == [(1, ""), (2, ""), (3, "email:0:700002")]


def test_added_spans_and_odd_rows(spark):
    rows = [(1, "bank GB82WEST12345698765432 now"), (2, "bank GB83WEST12345698765432"), (3, "call 030 1234567"), (4, "item 030 1234567"),
            (5, None), (5, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id, r.spans, r.scores) for r in personal_data(table).collect())
    assert found == [(1, "iban:5:27", "1.0"), (2, "", ""), (3, "local_phone:5:16", "0.5"), (4, "", ""), (5, "", ""), (5, "", "")]
    assert personal_data(table.limit(0)).count() == 0


def test_context_reaches_over_earlier_spans(spark):
    rows = [(1, "call 030 1234567 or 030 7654321"), (2, "call 030 1234567" + " " * 40 + "030 7654321")]
    found = sorted((r.doc_id, r.spans) for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(1, "local_phone:5:16,local_phone:20:31"), (2, "local_phone:5:16")]


def test_account_numbers_in_groups(spark):
    rows = [(1, "bank GB82 WEST 1234 5698 7654 32 NOW"), (2, "ES91 2100 0418 4502 0005 1332 PAID"), (3, "GB83 WEST 1234 5698 7654 32"),
            (4, "GB82 WEST 1234 5698 7654 32 GB82WEST12345698765432")]
    found = sorted((r.doc_id, r.spans) for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(1, "iban:5:32"), (2, "iban:0:29"), (3, ""), (4, "iban:0:27,iban:28:50")]


def test_very_many_matches(spark):
    """A text full of addresses takes seconds, not the square of their number."""
    text = "".join(f"u{k}@b.co, " for k in range(100_000))
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    found = personal_data(table).first()
    assert time.monotonic() - started < 60
    assert found.n_email == 100_000
    assert found.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans(text)).encode()).hexdigest()
