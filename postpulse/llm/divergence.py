"""How the words of each source differ from those of the other sources of its language.

Texts are split and counted in Arrow's own functions, a task at a time, and the counts are
merged by Spark. The merged counts are then cut into shards by term: a shard has the counts
of all sources for its terms as columns, so it can add up its part of every divergence.

All shares are whole numbers of billionths and all divergences sums of whole numbers, so
results don't depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.common import arrow_pass, written

BETWEEN_TERMS = r"[\x00-@\[-`{-\x7F]+"  # what is neither a letter A-Z, a-z nor beyond ASCII
MIN_DOCUMENTS = 3
TOP_TERMS = 200
TEXT_BYTES = 1 << 24  # of texts that are split at a time
HELD_ROWS = 1 << 20  # counts that a task merges before it passes them on
SHARD_ROWS = 1 << 16
CELLS = 1 << 21  # of a block of terms and sources

COUNTS = "lang string, source string, term string, n long, documents long"


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch (lang, source, text) with a bounded number of bytes, or one long text."""
    upto = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, before + TEXT_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _counted(batch: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, n, documents) of a batch; a row without a term for each group that occurs."""
    lang, source = (batch.column(k).dictionary_encode() for k in (0, 1))
    group = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
    split = pc.split_pattern_regex(pc.ascii_lower(batch.column(2)), BETWEEN_TERMS)
    terms = split.flatten().dictionary_encode()
    found = pa.table({"row": pc.list_parent_indices(split), "term": terms.indices})
    found = found.group_by(["row", "term"]).aggregate([([], "count_all")])
    found = pa.table({"group": group[found["row"].to_numpy()], "term": found["term"], "n": found["count_all"]})
    found = found.group_by(["group", "term"]).aggregate([("n", "sum"), ("n", "count")])
    found = found.append_column("name", terms.dictionary.take(found["term"].combine_chunks()))
    found = found.filter(pc.not_equal(found["name"], ""))
    groups = np.unique(group)
    zeros = np.zeros(len(groups), np.int64)
    group = np.concatenate([found["group"].to_numpy(), groups])
    return pa.table({
        "lang": lang.dictionary.take(pa.array(group // len(source.dictionary))),
        "source": source.dictionary.take(pa.array(group % len(source.dictionary))),
        "term": pa.chunked_array([*found["name"].chunks, pa.nulls(len(groups), pa.string())]),
        "n": np.concatenate([found["n_sum"].to_numpy(), zeros]),
        "documents": np.concatenate([found["n_count"].to_numpy(), zeros])})


def _merged(tables: list[pa.Table]) -> pa.Table:
    keys = ["lang", "source", "term"]
    sums = pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum"), ("documents", "sum")])
    return sums.select([*keys, "n_sum", "documents_sum"]).rename_columns([*keys, "n", "documents"])


def term_counts(documents: DataFrame, lang_col: str = "lang", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """Partial counts (lang, source, term, n, documents) of ``documents``, to be added up by key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            for piece in _pieces(batch):
                held.append(_counted(piece))
                rows += held[-1].num_rows
                if rows > HELD_ROWS:
                    held = [_merged(held)]
                    rows = held[0].num_rows
                    if 2 * rows > HELD_ROWS:
                        yield from held[0].to_batches()
                        held, rows = [], 0
        if held:
            yield from _merged(held).to_batches()

    names = {"lang": lang_col, "source": source_col, "text": text_col}
    return arrow_pass(documents.select(*(F.coalesce(column, F.lit("")).alias(name) for name, column in names.items())),
                      run, COUNTS)


def _share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 * count / total), exact for totals up to 9 * 10^15."""
    value, rest = np.zeros_like(count), count
    for _ in range(3):
        whole, rest = np.divmod(rest * 1000, total)
        value = value * 1000 + whole
    return value + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def shard_divergence(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """What one shard of terms of a language adds: its part of each pair, and its own best terms.

    ``groups`` has every source of the language with its ``total`` and the language's number of
    terms, ``counts`` the sources' counts of the terms of this shard.
    """
    names, total = groups["source"].combine_chunks(), groups["total"].to_numpy()
    size, kept = len(names), groups["terms"][0].as_py()
    terms = counts["term"].combine_chunks().dictionary_encode()
    source = pc.index_in(counts["source"], names).to_numpy()
    order = np.argsort(terms.indices.to_numpy(), kind="stable")
    term, source, n = terms.indices.to_numpy()[order], source[order], counts["n"].to_numpy()[order]
    pairs = np.zeros((size, size), np.int64)
    best = []
    step = max(1, CELLS // size)
    for start in range(0, len(terms.dictionary), step):
        width = min(step, len(terms.dictionary) - start)
        here = slice(*np.searchsorted(term, [start, start + width]))
        table = np.zeros((size, width), np.int64)
        table[source[here], term[here] - start] = n[here]
        p = _share(table + 1, (total + kept)[:, None])
        for one in range(size):
            pairs[one] += _distance(p[one], p).sum(axis=1)
        q = _share(table.sum(axis=0) + 1, total.sum() + kept)
        own, at = np.nonzero((table > 0) & (p > q))
        value = _distance(p[own, at], q[at])
        found = pa.table({"own": own, "value": value, "item": terms.dictionary.take(pa.array(at + start))})
        for one in np.unique(own):
            best.append(found.filter(pc.equal(found["own"], int(one)))
                        .sort_by([("value", "descending"), ("item", "ascending")]).slice(0, TOP_TERMS))
    one, other = np.nonzero(~np.eye(size, dtype=bool))
    rows = [pa.table({"own": one, "value": pairs[one, other], "item": names.take(pa.array(other)),
                      "part": pa.array(["pair"] * len(one), pa.string())})]
    rows += [table.append_column("part", pa.array(["term"] * len(table), pa.string())) for table in best]
    found = pa.concat_tables(rows)
    return pa.table({"lang": pa.array([groups["lang"][0].as_py()] * len(found), pa.string()),
                     "source": names.take(found["own"].combine_chunks()), "part": found["part"],
                     "item": found["item"], "value": found["value"]})


def source_divergence(documents: DataFrame, lang_col: str = "lang", source_col: str = "source",
                      text_col: str = "text") -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Part ``pair`` has the divergence from each other source of the language, part ``term`` the
    200 terms that the source uses most above the language's own rate. A term counts if three
    rows of its language have it. Shares are smoothed by one occurrence a term, and a
    divergence is the sum of (p - q)^2 / q over all terms of the language.

    Null texts, languages and sources are empty strings. Repeated rows count each time. A
    language without terms has pairs of value 0; one with a single source has no pairs. An
    empty table gives no rows. Pairs grow with the square of a language's sources, as they
    are what is asked for; the counts of a term never meet in more than one row a source.
    """
    word = Window.partitionBy("lang", "term")
    # Dealt by language and term once, the rows serve the merging by source and the sums over all sources.
    merged = (term_counts(documents, lang_col, source_col, text_col).repartition("lang", "term")
              .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
              .withColumn("all", F.sum("documents").over(word))
              .withColumn("first", (F.col("source") == F.min("source").over(word)) & F.col("term").isNotNull()))
    counts = written(merged.filter(F.col("term").isNull() | (F.col("all") >= MIN_DOCUMENTS))
                     .select("lang", "source", "term", "n", "first"), "term-counts")
    shards = 1 + counts.count() // SHARD_ROWS
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum(F.col("first").cast("long")).alias("new"))
    groups = (groups.withColumn("terms", F.sum("new").over(Window.partitionBy("lang"))).drop("new")
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    dealt = (counts.filter("term is not null").select("lang", "source", "term", "n")
             .withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int")))
    found = written(dealt.groupBy("lang", "shard").cogroup(groups.groupBy("lang", "shard"))
                    .applyInArrow(shard_divergence, "lang string, source string, part string, item string, value long"),
                    "divergence-parts")
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    pairs = (found.filter("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
             .withColumn("rank", F.row_number().over(best)))
    terms = found.filter("part = 'term'").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= TOP_TERMS)
    return pairs.unionByName(terms)
