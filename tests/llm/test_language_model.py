"""Text scores: exact counts against plain Python, and a model that predicts held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from postpulse.llm.language_model import _answered, _bit_odds, _other_branches, text_scores


def tokens_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0D]+", (text or "").translate({k: k + 32 for k in range(65, 91)})) + [""]


def test_scores(spark):
    rng = random.Random(2)
    words = {"en": [f"{a}{b}{c}" for a in "bdfgt" for b in "aeiou" for c in ("ng", "st", "rk")],
             "fr": [f"{a}{b}{c}" for a in "lmnpr" for b in "éaiou" for c in ("que", "eau", "oir")]}
    rows = []
    for i in range(400):
        lang = rng.choice(["en", "fr"])
        rows.append((i, " ".join(rng.choice(words[lang]) + ("s" if rng.random() < 0.05 else "") for _ in range(rng.randrange(1, 120))), lang))
    rows += [(500, None, None), (501, "", "en"), (501, "", "en"), (502, "Ünseen Words\there!", "xx"), (503, "again " * 3000, "en")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, count int")
    found = text_scores(table).collect()
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(t for i, text, _ in rows if not held_out(i) for t in tokens_of(text))
    total = sum(counts.values())
    base = lambda text: sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens_of(text))
    assert len(found) == len(rows)
    texts = {i: text for i, text, _ in rows}
    for r in found:
        tokens = tokens_of(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out(r.doc_id), len(tokens), total)
        assert r.n_known == sum(counts[t] > 0 for t in tokens)
        assert math.isclose(r.base_score, base(texts[r.doc_id]), rel_tol=1e-9)
        assert -math.inf < r.score < 0
    unseen = [r for r in found if r.held_out and r.n_tokens > 20]
    assert sum(r.score > r.base_score for r in unseen) > 0.9 * len(unseen)
    assert text_scores(table.limit(0)).count() == 0


def test_every_byte_of_a_long_word_counts(spark):
    # Made-up texts: unbroken letters stand for encoded data.
    rng = random.Random(5)
    unbroken = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(8000))
    learned = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 != 1]
    held_out = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 1]
    rows = [(i, " ".join(rng.choice(["some", "plain", "words", "here"]) for _ in range(30)), "en") for i in learned]
    rows += [(held_out[0], unbroken[:1000], "en"), (held_out[1], unbroken, "en"),
             (held_out[2], f"{unbroken[:1000]} {unbroken[:1000]}", "en")]
    score = {r.doc_id: r.score for r in text_scores(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert score[held_out[1]] < 6 * score[held_out[0]] < 0
    assert -math.inf < score[held_out[2]] < score[held_out[0]]


def test_word_order_counts(spark):
    # Made-up texts: every sentence has its words in one order.
    rng = random.Random(7)
    sentences = ["the old boat crossed a wide river", "green birds sing before early light", "my uncle sells fresh bread daily"]
    rows = [(i, " ".join(rng.choice(sentences) for _ in range(6)), "en") for i in range(300)]
    fluent = " ".join(sentences * 2)
    shuffled = " ".join(rng.sample(fluent.split(), len(fluent.split())))
    rows += [(None, fluent, "en"), (None, shuffled, "en")]  # held out
    found = text_scores(spark.createDataFrame(rows, "doc_id long, text string, lang string")).filter("doc_id is null").collect()
    scores, bases = sorted(r.score for r in found), [r.base_score for r in found]
    assert math.isclose(*bases, rel_tol=1e-9)
    assert scores[0] < 2 * scores[1] < 0


def test_context_counts_stay_apart():
    # Many more contexts than fit into a table of a fixed size: each keeps its own count.
    n = 300_000
    keys = np.arange(1, n + 1, dtype=np.uint64) << np.uint64(20) | np.uint64(97)
    counts = np.arange(n) % 200 + 1
    found = _answered(pa.table({"block": [0], "part": [0], "keys": [keys.tobytes()],
                                "counts": pa.array([counts.astype("<u1").tobytes()])}))
    assert found["counts"][0].as_py() == counts.astype("<u1").tobytes()
    assert not any(found["others"][0].as_py())


def test_chances_of_all_next_bytes_add_up_to_one():
    rng = np.random.default_rng(2)
    keys = (np.arange(40, dtype=np.uint64)[:, None] << np.uint64(9) | np.arange(256, dtype=np.uint64)).ravel()
    counts = (rng.pareto(0.4, len(keys)) * rng.integers(0, 2, len(keys))).astype(np.int64)
    odds, known = _bit_odds(counts, _other_branches(keys, counts))
    chances = np.prod(1 / (1 + np.exp(-odds.astype(np.float64))), axis=1).reshape(40, 256)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-5)
    assert known.all()
