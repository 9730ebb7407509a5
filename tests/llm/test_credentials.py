"""Secrets against plain patterns. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

from postpulse.llm.credentials import Automaton, secrets

PLAIN = {
    "assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|secret|SECRET|token|[Aa]pi_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}


def plain_spans(text: str) -> str:
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(span for *_, span in sorted(found))


def test_base_spans(spark):
    rng = random.Random(8)
    key = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    parts = ["PassWord: ", "token = '", "secret=", "SECRET:", "api_key=", "Apikey\": ", "toKen=", " ", "\n", "é𝒳", "plain words ", "passwd="]
    texts = []
    for _ in range(300):
        texts.append("".join(rng.choice(parts) + rng.choice([key("0123456789abcdef", 30), "AKIA" + key("ABCDEFGH0123", 16), "AKIA12", "short",
                     key("abcXYZ019_", 12), "deadbeef", " "]) for _ in range(rng.randrange(6))).replace("toKen", "token"))
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in secrets(table).collect()}
    for i, text in enumerate(texts):
        base = plain_spans(text)
        assert found[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest(), text
        assert ",".join(s for s in found[i].spans.split(",") if not s.startswith("format")) == base
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == tuple(base.count(kind + ":") for kind in PLAIN)


def test_automaton_learns_a_format():
    rng = random.Random(1)
    make = lambda: "".join(rng.choice("GHJK") for _ in range(4)) + "-" + "".join(rng.choice("0123456789") for _ in range(12))
    automaton = Automaton(make() for _ in range(500))
    assert sum(automaton.accepts(make()) for _ in range(200)) > 170
    assert not any(automaton.accepts(text) for text in ("ordinary-word-12", "12345678-GHJK-99", "GHJKGHJKGHJKGHJK1"))


def test_odd_rows(spark):
    table = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "0" * 200_000)], "doc_id long, text string")
    assert sorted((r.doc_id, r.spans) for r in secrets(table).collect()) == [(1, ""), (1, ""), (2, ""), (3, "hex:0:200000")]
    assert secrets(table.limit(0)).count() == 0


def test_letters_only_credentials_are_found(spark):
    """Strings without digits, short ones and long ones are scored like all others."""
    rng = random.Random(3)
    make = lambda n: "".join(rng.choice("GHJKLMNPQRSTUVWXYZ") + rng.choice("ghjkmnpqrstuvwxyz") for _ in range(n))
    rows = [(k, f"password: {make(rng.choice([4, 5, 6, 90]))}") for k in range(300)]
    rows += [(1000, f"see {make(5)} there"), (1001, f"see {make(90)}"), (1002, "Ordinary words stay, 4111111111111111 and 12345678 too")]
    found = {r.doc_id: r.spans for r in secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1000], found[1001], found[1002]) == ("format:4:14", "format:4:184", "")


def test_very_many_strings(spark):
    """A long text full of credentials and other strings takes seconds."""
    rng = random.Random(4)
    text = " ".join(f"token={rng.getrandbits(64):016x} {rng.getrandbits(60):015x}zz" for _ in range(50_000))
    started = time.monotonic()
    found = secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert found.n_assign == 50_000
    assert time.monotonic() - started < 40
