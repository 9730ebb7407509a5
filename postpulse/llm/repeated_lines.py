"""Passages of whole lines that repeat, by a suffix array over line ids.

Every line that occurs more than once gets an id; the others end a passage. The suffixes
of the id sequences are sorted by prefix doubling: a rank by the first line, then by the
first 2, 4, 8 ... lines, each from a pair of earlier ranks. Suffixes that agree on their
first lines are neighbours in that order, an interval with a common prefix. A passage
counts once it has ``min_words`` words, so no rank beyond that many lines is needed.

Of each passage the copy in the smallest document id stays and the later copies go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.common import arrow_pass, byte_texts, whole_groups, written

MIN_WORDS = 50
# What tells one document from the others: its id and a hash of id and text, as ids may repeat.
DOCUMENT = ["doc_id", "row"]


def text_lines(documents: DataFrame) -> DataFrame:
    """(row, doc_id, line, at, size, hash, words) for every line that has words.

    ``line`` counts these lines from 0; ``at`` and ``size`` say which lines of the text it
    takes with it: itself and the blank ones behind it, the first also those before it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], [], []]
            for k, text in enumerate(byte_texts(batch.column(2))):
                lines = text.split(b"\n")
                words = [len(line.split()) for line in lines]
                full = [at for at, n in enumerate(words) if n]
                starts = [0, *full[1:]] if full else []
                out[0] += [k] * len(full)
                out[1] += range(len(full))
                out[2] += starts
                out[3] += [b - a for a, b in zip(starts, [*starts[1:], len(lines)])]
                out[4] += [xxhash.xxh3_128_digest(lines[at].strip()) for at in full]
                out[5] += [words[at] for at in full]
            rows = pa.array(out[0], pa.int64())
            columns = [pa.array(c, t) for c, t in zip(out[1:], (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *columns],
                                             ["row", "doc_id", "line", "at", "size", "hash", "words"])

    return arrow_pass(documents, run, "row long, doc_id long, line int, at int, size int, hash binary, words long")


def _ranked(table: DataFrame, by: list[str], rank: str) -> DataFrame:
    """``table`` with increasing numbers for the distinct values of ``by``, in their order."""
    order = written(table.select(*by).distinct().orderBy(*by)
                    .withColumn(rank, F.monotonically_increasing_id()), "line-ranks")
    return table.join(order, by)


def passage_copies(lines: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, row, first, end): lines of later copies of repeated passages.

    A passage is given by the shortest runs of lines with ``min_words`` words that it holds:
    from each of its lines on, and up to each of them. Together they cover all of it.
    """
    place = F.struct(*DOCUMENT, "line")
    # Any order of single lines will do, so each repeated one is simply numbered.
    repeated = written(lines.groupBy("hash").agg(F.min(place).alias("one"), F.max(place).alias("two")).filter("one <> two")
                       .select("hash", F.monotonically_increasing_id().alias("rank0")), "repeated-lines")
    active = lines.join(repeated, "hash").dropDuplicates([*DOCUMENT, "line"])
    run = Window.partitionBy(*DOCUMENT, "run")
    active = (active.withColumn("run", F.col("line") - F.row_number().over(Window.partitionBy(*DOCUMENT).orderBy("line")))
              .withColumn("total", F.sum("words").over(run)).filter(F.col("total") >= min_words))
    table = written(active.select(*DOCUMENT, "line", "run", "words", "rank0"), "lines")
    levels = max(1, min_words.bit_length())
    for k in range(1, levels):
        following = F.coalesce(F.lead(f"rank{k - 1}", 1 << (k - 1)).over(run.orderBy("line")), F.lit(-1).cast("long"))
        pairs = table.withColumn("following", following)
        table = written(_ranked(pairs, [f"rank{k - 1}", "following"], f"rank{k}").drop("following"), "lines")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, "row"):
            doc, row, line, run, words = (part.column(c).to_numpy() for c in (*DOCUMENT, "line", "run", "words"))
            ranks = np.stack([part.column(f"rank{k}").to_numpy() for k in range(levels)])
            new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (row[1:] != row[:-1]) | (run[1:] != run[:-1])])
            segment = np.cumsum(np.isin(np.arange(len(row)), new)) - 1
            ends = np.r_[new[1:], len(row)]
            before = np.r_[0, np.cumsum(words)]
            here = np.arange(len(row))
            end = np.searchsorted(before, before[:-1] + min_words)
            ahead = end <= ends[segment]
            start = np.searchsorted(before, before[1:] - min_words, side="right") - 1
            behind = start >= new[segment]
            first = np.concatenate([here[ahead], start[behind]])
            last = np.concatenate([end[ahead], here[behind] + 1])
            first, last = np.unique(np.stack([first, last]), axis=1)
            n = last - first
            level = np.frexp(n)[1] - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (doc[first], row[first], line[first], n, ranks[level, first],
                                       ranks[level, last - (1 << level)])],
                [*DOCUMENT, "line", "n", "head", "tail"])

    found = written(arrow_pass(table.repartition(*DOCUMENT).sortWithinPartitions(*DOCUMENT, "line"), runs,
                               "doc_id long, row long, line int, n long, head long, tail long"), "line-runs")
    intervals = (found.groupBy("n", "head", "tail").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
                 .filter("kept <> last").drop("last"))
    return (found.join(intervals, ["n", "head", "tail"]).filter(place != F.col("kept"))
            .select(*DOCUMENT, F.col("line").alias("first"), (F.col("line") + F.col("n")).alias("end")))


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = MIN_WORDS, count_col: str | None = "removed_lines") -> DataFrame:
    """``documents`` with the later copies of repeated passages cut from the text, and how many lines went.

    That number is the last column, ``count_col``, and takes the place of one of that name; with
    None there is none.
    Every row stays; a text of which nothing is left is empty. Null texts stay null. Lines are
    compared without white space around them. Rows that repeat both id and text are one
    document: they do not count as copies of each other and get the same result. A passage
    that repeats within a document loses its later copies too. Rows without an id come first
    in the order that decides which copy stays.
    """
    # No id counts as the smallest one, which keeps the keys free of nulls.
    keyed = documents.withColumns({"__id": F.coalesce(F.col(id_col).cast("long"), F.lit(-1 << 63)),
                                   "__row": F.xxhash64(id_col, text_col)})
    lines = written(text_lines(keyed.select(F.col("__row").alias("row"), F.col("__id").alias("doc_id"),
                                            F.col(text_col).alias("text"))), "text-lines")
    gone = passage_copies(lines, min_words).select(
        *DOCUMENT, F.explode(F.expr("sequence(first, cast(end - 1 as int))")).alias("line")).distinct()
    gone = (gone.join(lines.select(*DOCUMENT, "line", "at", "size").distinct(), [*DOCUMENT, "line"])
            .select(*DOCUMENT, F.explode(F.expr("sequence(at, at + size - 1)")).alias("at"))
            .groupBy(F.col("doc_id").alias("__gone_id"), F.col("row").alias("__gone")).agg(F.collect_set("at").alias("__lines")))
    joined = (keyed.join(gone, (F.col("__id") == F.col("__gone_id")) & (F.col("__row") == F.col("__gone")), "left")
              .withColumn("__text", F.when(F.col("__lines").isNotNull(), F.split(text_col, "\n", -1))))
    kept = F.expr("""array_join(transform(
        array_sort(array_except(sequence(0, size(__text) - 1), __lines)), i -> __text[i]), '\\n')""")
    columns = [F.when(F.col("__lines").isNull(), F.col(text_col)).otherwise(kept).alias(text_col)
               if name == text_col else F.col(f"`{name}`") for name in documents.columns if name != count_col]
    if count_col:
        columns.append(F.coalesce(F.size("__lines"), F.lit(0)).cast("long").alias(count_col))
    return joined.select(*columns)
