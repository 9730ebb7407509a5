"""The pipeline on a small table: what goes, what stays, and the columns of each stage."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from postpulse.llm.common import written

needs_pieces = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@needs_pieces
def test_stages(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choice("abcdeiou") for _ in range(rng.randrange(2, 9))) for _ in range(n)).capitalize() + "."
    rows = [(i, prose(120) if i % 5 else " | ".join(prose(1).upper() for _ in range(60))) for i in range(1, 200)]
    good = {i for i, _ in rows if i % 5}
    base, item, license_text = prose(300), prose(30), prose(60)
    rows += [(500, base), (501, base + " end."), (502, item + "\n" + prose(100)), (503, prose(90) + "\n" + license_text),
             (504, prose(90) + "\n" + license_text)]
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(bool(i % 5)), 0) for i, _ in rows if i < 200], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = written(stage(spark, docs, folder), "stage")
        if k < 4:
            assert docs.columns == columns, name
    found = {r.doc_id: r.decoded for r in docs.collect()}
    assert set(found) == good | {500, 503, 504}
    assert license_text in found[503] and license_text not in found[504]


@needs_pieces
def test_stages_on_odd_rows_and_empty_tables(spark, tmp_path):
    rng = random.Random(10)
    prose = lambda n: " ".join("".join(rng.choice("abcdeiou") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    folder, item, text, passage = str(tmp_path), prose(30), prose(90), prose(60)
    spark.createDataFrame([(1, item), (None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = [(1, None), (2, ""), (3, text), (3, text), (4, text), (5, item), (5, item), (None, text), (6, prose(40) + "\n" + passage),
            (7, prose(50) + "\n" + passage)]
    schema = "doc_id long, text string, removed_lines string, component_id int, n_chars long"
    docs = spark.createDataFrame([(i, t, "own", 7, len(t or "")) for i, t in rows], schema)
    stages = dict(corpus_pipeline.STAGES)

    def ids(name, table=docs):
        found = written(stages[name](spark, table, folder), "stage")
        assert name == "pieces" or found.columns == docs.columns
        return sorted(r.doc_id or 0 for r in found.collect())

    every = sorted(i or 0 for i, _ in rows)
    assert ids("quality") in (every, [0])  # without labels all score the same
    assert ids("repeated lines") == every
    cut = {r.doc_id: (r.text, r.n_chars) for r in stages["repeated lines"](spark, docs, folder).filter("doc_id in (1, 7)").collect()}
    assert cut[1][0] is None and passage not in cut[7][0] and cut[7][1] == len(cut[7][0])
    assert ids("near duplicates") == [0, 1, 3, 3, 5, 5, 6, 7]
    assert ids("benchmark") == [0, 1, 2, 3, 3, 4, 6, 7]
    assert ids("pieces") == every
    docs.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
