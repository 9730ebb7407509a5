"""Repeated passages against a plain search over all runs of lines."""

from __future__ import annotations

import random

from postpulse.llm.repeated_lines import without_repeats


def plain_result(docs: dict[int, str], min_words: int) -> dict[int, str]:
    """Every run of enough words is looked up among all earlier places."""
    sequences = {i: [(k, line.strip()) for k, line in enumerate(t.split("\n")) if line.split()] for i, t in docs.items()}
    seen, gone = {}, {i: set() for i in docs}
    for i in sorted(docs):
        lines = sequences[i]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[a:b])
                if sum(len(line.split()) for line in run) >= min_words and seen.setdefault(run, (i, a)) != (i, a):
                    gone[i] |= set(range(a, b))
    out = {}
    for i, text in docs.items():
        raw, lines = text.split("\n"), sequences[i]
        owner = [max([n for n, (k, _) in enumerate(lines) if k <= at], default=0) for at in range(len(raw))]
        out[i] = "\n".join(line for at, line in enumerate(raw) if owner[at] not in gone[i]) if gone[i] else text
    return out


def test_matches_plain_search(spark):
    rng = random.Random(2)
    pool = [" ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([1, 2, 3, 6]))) for _ in range(25)]
    passages = [[rng.choice(pool) for _ in range(rng.choice([2, 5, 9, 20]))] for _ in range(6)]
    docs = {}
    for i in range(50):
        lines = []
        for _ in range(rng.choice([0, 1, 3])):
            lines += [rng.choice(pool + ["", "  ", f"only {i} {rng.random()}"]) for _ in range(rng.randrange(6))]
            lines += rng.choice(passages)
        docs[i] = "\n".join(lines)
    docs[50] = docs[10]
    docs[51] = "\n\n" + docs[11] + "\n"
    table = spark.createDataFrame([(i, "clash", t) for i, t in docs.items()], "doc_id long, line string, text string")
    found = without_repeats(table, min_words=12)
    assert found.columns == ["doc_id", "line", "text", "removed_lines"]
    rows = found.collect()
    expected = plain_result(docs, 12)
    assert {r.doc_id: r.text for r in rows} == expected
    assert sum(expected[i] != docs[i] for i in docs) > 10


def test_odd_rows(spark):
    long = "\n".join(f"line {k} " + "word " * 30 for k in range(3))
    table = spark.createDataFrame([(1, long), (1, long), (2, None), (3, ""), (4, long), (None, "x")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.text, r.removed_lines) for r in without_repeats(table).fillna("null", "text").collect())
    assert rows == [(0, "x", 0), (1, long, 0), (1, long, 0), (2, "null", 0), (3, "", 0), (4, "", 3)]
    assert without_repeats(table.limit(0)).count() == 0


def test_a_column_of_the_same_name_is_replaced_or_kept(spark):
    long = "word " * 60
    table = spark.createDataFrame([(1, "a", long), (2, "b", long)], "doc_id long, removed_lines string, text string")
    found = without_repeats(table)
    assert found.columns == ["doc_id", "text", "removed_lines"]
    assert sorted(map(tuple, found.collect())) == [(1, long, 0), (2, "", 1)]
    kept = without_repeats(table, count_col=None)
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "a", long), (2, "b", "")]


def test_a_very_long_text(spark):
    """A text of 200,000 lines that another one repeats from its middle on."""
    lines = [f"line {k} of a long text" for k in range(200_000)]
    table = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(lines[100_000:]) + "\nnew")], "doc_id long, text string")
    found = {r.doc_id: (len(r.text), r.removed_lines) for r in without_repeats(table).collect()}
    assert found == {1: (len("\n".join(lines)), 0), 2: (3, 100_000)}
