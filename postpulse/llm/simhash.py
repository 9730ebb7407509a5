"""Near-duplicate documents by SimHash fingerprints, found with a Golay-code fuzzy hash.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most four.
Comparing all pairs is out of the question, so each fingerprint is filed under keys such
that linked ones share a key:

* The bits are cut into three segments. Four differing bits leave one segment intact and
  another with two errors at most, or they put one error into two segments and at most two
  into the third.
* A segment with at most two errors is matched by codewords of the Golay code near it
  (see ``golay``), an intact one by its bits, and one with a single error by the half
  of it that the error missed.

Every key has 33 bits or more. Fingerprints that share one are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, permutations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import LOWER, arrow_pass, byte_texts, written
from postpulse.llm.components import connected_components
from postpulse.llm.golay import near_codewords

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits
BLOCK = 1 << 17  # fingerprints of one key that a task compares at a time


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's shingles; 0 for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 size: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint as a signed 64-bit number) of every row; a null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(text, size) for text in byte_texts(batch.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["id", "fingerprint"])

    return arrow_pass(documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")),
                      run, "id long, fingerprint long")


def _keys(values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the fingerprints, and the fingerprints once more beside them."""
    values = values.view(np.uint64)
    parts = [(values >> np.uint64(at)).astype(np.int64) & ((1 << n) - 1) for at, n in SEGMENTS]
    codes = [near_codewords(part) for part in parts]
    kind = 0

    def filed(code: int, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near, new = codes[code]
        keys = (kind << 40) | near.astype(np.int64) | (rest << 12)[:, None]
        return keys[new], np.broadcast_to(values[:, None], new.shape)[new]

    for exact, code in permutations(range(3), 2):
        yield filed(code, parts[exact])
        kind += 1
    for code in range(3):
        one, two = (part for k, part in enumerate(parts) if k != code)
        for halves in range(4):
            first = one >> 11 if halves & 1 else one & 2047
            second = two >> 11 if halves & 2 else two & 2047
            yield filed(code, first << 11 | second)
            kind += 1


def _near(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(one ^ others) <= MAX_DISTANCE


def spanning_links(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all fingerprints which are connected within ``values``, one less than they are.

    A group of near copies thus gives as many links as it has members, not as many as pairs.
    """
    left = values
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            one = waiting.pop()
            near = _near(one, left)
            if near.any():
                waiting.extend(left[near])
                yield one, left[near]
                left = left[~near]


def _rows(key: int | None, block: int | None, a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
    """Links if ``b`` is given, else fingerprints of one block of a key that has several."""
    a = pa.array(a.view(np.int64))
    nothing = pa.nulls(len(a), pa.int64())
    return pa.RecordBatch.from_arrays(
        [a, pa.array(b.view(np.int64)) if b is not None else nothing,
         nothing if key is None else pa.array(np.full(len(a), key)),
         nothing if block is None else pa.array(np.full(len(a), block))], ["a", "b", "key", "block"])


def _linked(groups: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    found = [(one, others) for values in groups for one, others in spanning_links(values)]
    if found:
        yield _rows(None, None, np.concatenate([np.full(len(others), one) for one, others in found]),
                    np.concatenate([others for _, others in found]))


def _compare(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Links within each key, from rows sorted by key; keys beyond one block also return their blocks."""
    keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    split, blocks = None, 0  # a key that filled blocks, and how many so far
    for batch in chain(batches, [None]):
        if batch is not None:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
        if not len(keys):
            continue
        done = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
        starts = np.flatnonzero(np.diff(keys[:done], prepend=keys[0] - 1))
        sizes = np.diff(starts, append=done)
        if done:
            if blocks and keys[0] == split:
                yield _rows(split, blocks, values[:sizes[0]], None)
            blocks = 0
        pairs = starts[sizes == 2]
        near = pairs[_near(values[pairs], values[pairs + 1])]
        if len(near):
            yield _rows(None, None, values[near], values[near + 1])
        yield from _linked(values[at:at + n] for at, n in zip(starts[sizes > 2], sizes[sizes > 2]))
        keys, values = keys[done:], values[done:]
        while len(keys) >= block:
            if keys[0] != split:
                split, blocks = keys[0], 0
            yield _rows(split, blocks, values[:block], None)
            yield from _linked([values[:block]])
            keys, values, blocks = keys[block:], values[block:], blocks + 1


def near_links(prints: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within the distance do.

    ``prints`` has each fingerprint once. Fingerprints of one key are compared within
    blocks of ``block``; a key with more of them has its blocks compared in pairs by
    separate tasks, so no task holds more than two blocks.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for part in range(0, len(values), 1 << 14):
                for keys, again in _keys(values[part:part + (1 << 14)]):
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(again.view(np.int64))],
                                                     ["key", "fingerprint"])

    def across(table: pa.Table) -> pa.Table:
        values = table.column("a").to_numpy().view(np.uint64)
        return pa.Table.from_batches(_linked([values]), _rows(None, None, values[:0], None).schema).select(["a", "b"])

    filed = arrow_pass(prints.select("fingerprint"), file, "key long, fingerprint long")
    found = written(arrow_pass(filed.repartition("key").sortWithinPartitions("key"),
                               lambda batches: _compare(batches, block), "a long, b long, key long, block long"),
                    "near-links")
    blocks = found.filter("key is not null").select("key", "block", "a")
    last = blocks.groupBy("key").agg(F.max("block").alias("last"))
    paired = (blocks.join(last, "key").withColumn("other", F.explode(F.expr("sequence(0L, last)")))
              .filter("other <> block")
              .select("a", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return (found.filter("key is null").select("a", "b")
            .unionByName(paired.groupBy("key", "low", "high").applyInArrow(across, "a long, b long")))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row per row of ``documents``.

    ``fingerprint`` has 16 hexadecimal digits. ``component_id`` is the smallest id that can be
    reached over links, the row's own included. Texts without words (null, empty, white space)
    share fingerprint 0 and so are linked with one another. Repeated rows give repeated
    results. A null id is never the smallest; a group of nothing else has a null component.
    """
    prints = written(fingerprints(documents, id_col, text_col, size), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct))
    rooted = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def keep_one(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``documents`` whose id is the smallest of their group of near-duplicates.

    Rows that repeat such an id stay too, and so do rows without an id.
    """
    found = near_duplicates(documents, id_col, text_col)
    later = found.filter("doc_id <> component_id").select(F.col("doc_id").alias("__later")).distinct()
    return documents.join(later, documents[id_col] == F.col("__later"), "left_anti")
