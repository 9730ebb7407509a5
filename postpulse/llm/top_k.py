"""Exact nearest vectors by inner product, with a three-phase uniform threshold.

Rows and queries are dealt into blocks, and every pair of blocks is one task.

1. A few blocks return each query's best local scores. The k-th best of these is a safe
   cutoff: the true answer cannot be worse.
2. Every block gets the cutoffs and returns the entries that reach them, k at most.
3. The entries collected are ranked exactly.

Scores are whole numbers, so no rounding decides a rank.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.common import own_columns, written
from postpulse.session import ship_package

BLOCK_ROWS = 16_384  # rows of one block, about; a task holds one block of rows and one of queries
PROBED = 8  # one block in so many takes part in the first phase
SCALE = 256


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _width(column: pa.ChunkedArray) -> int:
    return max((len(vector) for vector in column.combine_chunks()), default=0)


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows for each query of two blocks, among those that reach the query's cutoff."""
    names = ["query_row", "query_id", "vec_id", "score"]
    kinds = [pa.int64()] * 4
    found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in names]
    if queries.num_rows and rows.num_rows:
        width = max(_width(queries["vector"]), _width(rows["vector"]))
        order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")  # of equal scores the smaller id comes first
        ids, keys = rows["vec_id"].to_numpy()[order], rows["row"].to_numpy()[order]
        there, asked = _matrix(rows["vector"], width)[order], _matrix(queries["vector"], width)
        bound = float(np.abs(there).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(1, width)
        if bound < 2 ** 53:  # then floating-point products and sums are exact, and much faster
            there, asked = there.astype(np.float64), asked.astype(np.float64)
        own, own_ids = queries["row"].to_numpy(), queries["vec_id"].to_numpy()
        cutoffs = queries["cutoff"].to_numpy()
        for first in range(0, len(asked), 128):
            scores = (asked[first:first + 128] @ there.T).astype(np.int64)
            for q, line in enumerate(scores, first):
                near = np.flatnonzero((line >= cutoffs[q]) & (keys != own[q]))
                if len(near) > k:
                    least = np.partition(line[near], len(near) - k)[len(near) - k]
                    above = near[line[near] > least]
                    near = np.concatenate([above, near[line[near] == least][:k - len(above)]])
                for column, values in zip(found, (np.full(len(near), own[q]), np.full(len(near), own_ids[q]), ids[near], line[near])):
                    column.append(values)
    return pa.table([pa.array(np.concatenate(column), kind) for column, kind in zip(found, kinds)], names)


def nearest(vectors: DataFrame, k: int = 5, query_every: int = 50, id_col: str = "vec_id",
            vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best other rows for each query row.

    Components x become floor(256 x); queries are the rows whose id is divisible by
    ``query_every``. Of equal scores the smaller id ranks first. Rows with a null id or vector, or with a
    component that is null or not finite, take no part. A vector shorter than another one
    counts as ending in zeros. A repeated row is a candidate, and a query, of its own.
    Scores must fit in 64 bits.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = written(vectors.filter(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
        .withColumn("row", F.monotonically_increasing_id()), "vectors")
    is_query = F.col("vec_id") % query_every == 0
    n_rows, n_queries = table.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = n_rows // block_rows + 1, n_queries // block_rows + 1
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    rows = own_columns(table).withColumn("block", deal(blocks)).withColumn(
        "query_block", F.explode(F.expr(f"sequence(0, {query_blocks - 1})")))
    queries = table.filter(is_query).withColumn("query_block", deal(query_blocks))
    ship_package(vectors.sparkSession)

    def compare(asked: DataFrame, every: int) -> DataFrame:
        asked = asked.withColumn("block", F.explode(F.expr(f"sequence(0, {blocks - 1}, {every})")))
        there = rows.filter(F.col("block") % every == 0)
        return (asked.groupBy("query_block", "block").cogroup(there.groupBy("query_block", "block"))
                .applyInArrow(partial(_best, k=k), "query_row long, query_id long, vec_id long, score long"))

    lowest = F.lit(-(1 << 63)).cast("long")
    # Sorted scores of the probed blocks: the k-th is the cutoff, if there are so many.
    local = compare(queries.withColumn("cutoff", lowest), PROBED).groupBy("query_row").agg(
        F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    cutoffs = local.select(F.col("query_row").alias("row"), F.get("scores", F.lit(k - 1)).alias("kth"))
    asked = queries.join(cutoffs, "row", "left").withColumn("cutoff", F.coalesce("kth", lowest)).drop("kth")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (compare(asked, 1).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
