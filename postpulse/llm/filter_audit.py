"""How document filters interact: what each removes alone, after others, and in every order.

A document is a word with one bit for each set of filters: the bit is 1 if the document
survives that set. Adding the words up bit by bit gives the survivors of all sets at once,
and any order of the filters is a walk through these sets. The bits are added with
carry-save adders: three words of one weight become a word of the same and one of twice
the weight, until few are left.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import arrow_pass, byte_texts, written

FILTERS = "ABCDE"  # too short, repetitive, too many capitals, markup characters, copy
CAPITALS = bytes(range(65, 91))
MARKUP = b"#$%&*|"
MIN_WORDS = 200
HELD_PARTS = 4096  # parts that a task adds up before it passes them on


def text_failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits."""
    words = text.split()
    points = len(text) - len(text.translate(None, bytes(range(128)) + bytes(range(192, 256))))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (len(words) < MIN_WORDS) | (100 * len(set(words)) < 50 * len(words)) << 1 \
        | (100 * capitals > 2 * points) << 2 | (len(text.translate(None, MARKUP)) < len(text)) << 3


def document_failures(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      part_col: str = "source") -> DataFrame:
    """(doc_id, part, failed) of every row; ``failed`` has a bit for each of the five filters.

    A row fails the last one, E, if a row with a smaller id has the same text. A null text is
    empty, a null part is the empty string. Rows that repeat both id and text get the same
    result. A row without an id is no copy and has none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_texts(batch.column(2))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(map(text_failures, texts), pa.int32()),
                 pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary())], ["doc_id", "part", "failed", "digest"])

    rows = written(arrow_pass(
        documents.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(part_col, F.lit("")).alias("part"),
                         F.col(text_col).alias("text")),
        run, "doc_id long, part string, failed int, digest binary"), "filter-failures")
    # The first row of each text is found again by its id, so a text with very many copies is no hot key.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (rows.join(firsts, ["doc_id", "digest"], "left")
            .select("doc_id", "part", F.col("failed").bitwiseOR(F.when(copy, 16).otherwise(0)).alias("failed")))


def survival_words(filters: int = len(FILTERS)) -> np.ndarray:
    """For each set of failed filters, the word of the sets that a document survives."""
    sets = range(1 << filters)
    return np.array([sum(1 << s for s in sets if not s & failed) for failed in sets], np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            odd = a ^ b
            carries.append(a & b | odd & c)
            words = np.concatenate([odd ^ c, words[3 * third:]])
        for word in words:
            counts += weight * (word >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(failures: DataFrame) -> DataFrame:
    """(part, subset, documents, good, toxic): rows that survive each set of filters.

    ``failures`` has (part, failed, good, toxic). A task adds its words up by part, so a part
    with most of the rows costs no more to merge than a small one.
    """
    def rows(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
        table = np.concatenate([*sums.values()], axis=1) if sums else np.zeros((3, 0), np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([*sums], object), 32), pa.string()),
             pa.array(np.tile(np.arange(32, dtype=np.int32), len(sums))), *map(pa.array, table)],
            ["part", "subset", "documents", "good", "toxic"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sums = survival_words(), {}
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            codes = parts.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            survived = words[batch.column(1).to_numpy()][order]
            good, toxic = (batch.column(k).to_numpy(zero_copy_only=False)[order] for k in (2, 3))
            ends = np.cumsum(np.bincount(codes, minlength=len(parts.dictionary)))
            for part, start, end in zip(parts.dictionary.to_pylist(), [0, *ends], ends):
                own = survived[start:end]
                found = np.stack([positional_popcount(own), positional_popcount(own[good[start:end]]),
                                  positional_popcount(own[toxic[start:end]])])
                sums[part] = sums[part] + found if part in sums else found
            if len(sums) > HELD_PARTS:
                yield rows(sums)
                sums = {}
        yield rows(sums)

    found = arrow_pass(failures.select("part", "failed", "good", "toxic"), run,
                       "part string, subset int, documents long, good long, toxic long")
    return found.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("documents", "good", "toxic")))


def order_rows(survivors: np.ndarray, filters: str = FILTERS) -> Iterator[tuple]:
    """The steps of every order of the filters, from the survivors of each set (all, good, toxic)."""
    n, everything = survivors[0], (1 << len(filters)) - 1
    bits = {name: 1 << k for k, name in enumerate(filters)}
    steps = []
    for order in permutations(filters):
        before = 0
        for step, name in enumerate(order, 1):
            after = before | bits[name]
            steps.append(("".join(order), step, name, after, *(survivors[:, before] - survivors[:, after])))
            before = after
    total = dict.fromkeys(filters, 0)
    for _, _, name, _, removed, _, _ in steps:
        total[name] += removed
    for order, step, name, after, removed, good, toxic in steps:
        yield (order, step, n[after], removed, n[0] - n[bits[name]] - removed,
               n[everything ^ bits[name]] - n[everything], good, toxic, total[name])


def filter_interactions(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        part_col: str = "source") -> DataFrame:
    """What each filter removes at each step of all 120 orders, for each part of ``documents``.

    Columns: part, filter_order, step, kept, removed, redundant (fails this filter, but an
    earlier one removed it), unique_fails (fails no other filter), good_lost and toxic_lost
    (removed rows whose label has quality or toxic 1) and shapley (removed by this filter,
    summed over all orders). Divided by 120, that is the filter's fair share of the removals.

    Rows without a label count as neither good nor toxic; of several labels of one id any
    may say so. An empty table has no parts. Rows count as often as they occur.
    """
    marks = labels.groupBy(F.col("doc_id").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = document_failures(documents, id_col, text_col, part_col).join(marks, "doc_id", "left")
    no = F.lit(False)
    survivors = subset_survivors(failures.select("part", "failed", F.coalesce("good", no).alias("good"),
                                                 F.coalesce("toxic", no).alias("toxic")))
    counts = F.struct("subset", "documents", "good", "toxic")
    parts = survivors.groupBy("part").agg(F.sort_array(F.collect_list(counts)).alias("sets"))  # 32 a part
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                table = np.array([[s[c] for s in sets] for c in ("documents", "good", "toxic")], np.int64)
                columns = [*zip(*order_rows(table))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(columns[0]), pa.string()), pa.array(columns[0], pa.string()),
                     pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:])],
                    ["part", "filter_order", "step", *names])

    return arrow_pass(parts, run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in names))
