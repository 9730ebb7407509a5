"""Benchmark passages in documents, found by winnowed fingerprints.

Documents and benchmark items are cut into words, and every seven consecutive words are
hashed. Of each seven neighbouring hashes the smallest is kept as a fingerprint. A shared
passage of 13 words holds seven such hashes, the same on both sides, so both keep the same
one: joining the fingerprints finds every shared passage of 13 words or more. Each match is
then extended word by word in both directions, and counts if 13 words or more agree.

An item of fewer than 13 words counts as one passage; its fingerprint is the hash of all
its words, and documents are hashed at those lengths too.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.common import arrow_pass, byte_texts, written

PASSAGE_WORDS = 13
GRAM_WORDS = 7
HIT_SHARE = 20  # a document is contaminated if at least one word in so many is hit
FILTER_BITS = 23  # the filter of benchmark fingerprints has 2^23 bits: 1 MB at any size

# Word bytes are digits, letters and everything beyond ASCII; the rest separates words.
WORDS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32
              for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def split_words(text: bytes) -> list[bytes]:
    return text.translate(WORDS).split()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each ``size`` consecutive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out = out * _STEP + hashes[k:k + n]
    out ^= out >> np.uint64(31)
    out *= _MIX
    return out ^ (out >> np.uint64(29))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in each ``window`` neighbours, the first one of equals."""
    n = len(hashes) - window + 1
    if n < 1:
        return np.zeros(0, np.int64)
    best, at = hashes[:n], np.arange(n)
    for k in range(1, window):
        other = hashes[k:k + n]
        at = np.where(other < best, np.arange(k, k + n), at)
        best = np.minimum(best, other)
    return np.unique(at)


def _marks(hashes: np.ndarray, lengths: Sequence[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Gram length, positions and hashes of a text's fingerprints."""
    if len(hashes) >= PASSAGE_WORDS:
        found = grams(hashes, GRAM_WORDS)
        at = winnow(found, PASSAGE_WORDS - GRAM_WORDS + 1)
        yield GRAM_WORDS, at, found[at]
    for size in lengths:
        found = grams(hashes, size)
        yield -size, np.arange(len(found)), found ^ _STEP


def item_marks(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, size, mark, before, words): the fingerprints of every item with the words around them.

    ``size`` is negative for an item that is a passage as a whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for item, text in zip(batch.column(0).to_pylist(), byte_texts(batch.column(1))):
                words = split_words(text)
                short = [len(words)] if 0 < len(words) < PASSAGE_WORDS else []
                for size, places, marks in _marks(word_hashes(words), short):
                    for at, mark in zip(places.tolist(), marks.view(np.int64).tolist()):
                        out.append((item, size, mark, *_reach(words, at, size)))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*out) if out else [[]] * 5, (pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.binary()))],
                ["item", "size", "mark", "before", "words"])

    return arrow_pass(items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")),
                      run, "item string, size int, mark long, before int, words binary")


def _reach(words: Sequence[bytes], at: int, size: int) -> tuple[int, bytes]:
    """How many words before a gram a passage with it can take in, and the words of its whole reach."""
    if size < 0:
        return 0, b" ".join(words[at:at - size])
    first = max(0, at + size - PASSAGE_WORDS)
    return at - first, b" ".join(words[first:at + PASSAGE_WORDS])


def _filter_of(marks: DataFrame) -> np.ndarray:
    """A bit for each value that the low bits of a fingerprint take, whatever the number of items."""
    low = F.col("mark").bitwiseAND((1 << FILTER_BITS) - 1)
    bits = (marks.select(F.shiftright(low, 5).alias("word"),
                         F.expr("shiftleft(1L, cast(mark & 31 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
    out = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    out[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def document_marks(documents: DataFrame, known: np.ndarray, lengths: Sequence[int]) -> DataFrame:
    """(row, doc_id, n_words, marks): every document, with those fingerprints that the filter lets pass."""
    kind = pa.list_(pa.struct([("size", pa.int32()), ("mark", pa.int64()), ("at", pa.int64()),
                               ("before", pa.int32()), ("words", pa.binary())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in byte_texts(batch.column(1)):
                words = split_words(text)
                counts.append(len(words))
                own = []
                for size, places, marks in _marks(word_hashes(words), lengths):
                    low = marks & np.uint64((1 << FILTER_BITS) - 1)
                    passed = known[low >> np.uint64(5)] >> (low & np.uint64(31)).astype(np.uint32) & 1 == 1
                    for at, mark in zip(places[passed].tolist(), marks[passed].view(np.int64).tolist()):
                        before, around = _reach(words, at, size)
                        own.append({"size": size, "mark": mark, "at": at, "before": before, "words": around})
                found.append(own)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)],
                                             ["doc_id", "n_words", "marks"])

    return arrow_pass(documents, run, "doc_id long, n_words long, marks array<struct<size: int, mark: long, "
                                      "at: long, before: int, words: binary>>")


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hit words of each match: as far as both sides agree, if that is a whole passage."""
    for batch in batches:
        row, passage, size, at, before, words, item_before, item_words = (c.to_pylist() for c in batch.columns)
        out = []
        for k in range(batch.num_rows):
            one, two = words[k].split(), item_words[k].split()
            if size[k] < 0:
                if one == two:
                    out.append((row[k], passage[k], at[k], at[k] - size[k]))
                continue
            left, right = 0, 0
            i, j = before[k], item_before[k]
            while left < min(i, j) and one[i - left - 1] == two[j - left - 1]:
                left += 1
            while right < min(len(one) - i, len(two) - j) and one[i + right] == two[j + right]:
                right += 1
            if right >= size[k] and left + right >= PASSAGE_WORDS:
                out.append((row[k], passage[k], at[k] - left, at[k] + right))
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*out) if out else [[]] * 4, [pa.int64()] * 4)],
            ["row", "passage", "first", "end"])


def benchmark_overlap(documents: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated): one row per document row.

    A word is hit if it stands in an occurrence of any 13 consecutive words of an item, or of
    a whole shorter item. ``items_sha256`` hashes the ids of the items that occur, sorted as
    strings and joined by commas. A document is contaminated if at least one word in twenty
    is hit. Null texts have no words, items without words never occur, and items
    without an id count as hits but are not listed. Repeated rows are judged one by one.
    """
    marks = written(item_marks(items, item_id_col, item_text_col), "benchmark-marks")
    lengths = [-row.size for row in marks.filter("size < 0").select("size").distinct().collect()]
    table = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = written(document_marks(table, _filter_of(marks), sorted(lengths))
                    .withColumn("row", F.monotonically_increasing_id()), "document-marks")
    # Items often share passages: documents meet each different one once, and its items afterwards.
    place = ["mark", "size", "before", "words"]
    passages = written(marks.select(*place).distinct().withColumn("passage", F.monotonically_increasing_id()), "passages")
    holders = marks.join(passages, place).select("passage", "item").distinct()
    matches = (found.select("row", F.explode("marks").alias("m")).select("row", "m.*")
               .join(passages.select("passage", "mark", "size", F.col("before").alias("item_before"),
                                     F.col("words").alias("item_words")), ["mark", "size"])
               .select("row", "passage", "size", "at", "before", "words", "item_before", "item_words"))
    hits = written(arrow_pass(matches, _extend, "row long, passage long, first long, end long").distinct(),
                   "benchmark-hits")
    # Sorted spans are merged as they are counted: only what lies beyond the last end is new.
    n_hit = F.expr("""aggregate(array_sort(collect_set(struct(first, end))), struct(0L as n, 0L as seen),
        (a, x) -> struct(a.n + greatest(x.end - greatest(x.first, a.seen), 0L) as n,
                         greatest(a.seen, x.end) as seen), a -> a.n)""")
    items_of = (hits.select("row", "passage").distinct().join(holders, "passage")
                .groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items")))
    per_row = hits.groupBy("row").agg(n_hit.alias("n_hit")).join(items_of, "row")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (found.select("row", "doc_id", "n_words").join(per_row, "row", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    ((n_hit > 0) & (HIT_SHARE * n_hit >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(documents: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``documents`` without those that hold benchmark passages; rows without an id stay."""
    found = benchmark_overlap(documents, items, id_col, text_col)
    dirty = found.filter("contaminated").select(F.col("doc_id").alias("__dirty")).distinct()
    return documents.join(dirty, documents[id_col] == F.col("__dirty"), "left_anti")
