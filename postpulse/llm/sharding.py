"""Shards of near-equal bytes whose documents are alike, by a k-d tree over their metadata.

The tree starts with one node for all documents. A node that has to give several shards is
cut where its documents spread most: across their sources, languages or sizes. The cut is
the weighted median (or another share, if the shards are odd in number), found by adding
up bytes in ever finer ranges of a sort key. So no task or driver ever holds the rows of a
node: it gets one row for each node and step.

Within one value of the chosen dimension, documents are ordered by a hash of their text and
then of their id. Equal texts with equal metadata thus share a shard, unless they weigh more
than a cut may be off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.common import written

SLACK = 0.001  # of a shard: how far a cut may be off its aim
GROUP_ROWS = 10_000  # rows that are numbered together
DIGIT = 16  # bits by which a range is refined at a time
KEY_BITS = 3 * DIGIT + 15  # of the sort key: 16 of the dimension, 24 of the text, 23 of the id
LAST_KEY = (1 << KEY_BITS) - 1


def nominal(column: str) -> Column:
    """A coordinate for names: equal ones are at one place, the others are scattered."""
    return F.pmod(F.xxhash64(column), F.lit(1 << DIGIT)).cast("long")


def magnitude(size: Column) -> Column:
    """A coordinate for sizes from 1 on, by their logarithm."""
    return F.floor(F.log2(size) * 1024)


def _at(values: list[int], index: Column) -> Column:
    return F.get(F.array(*(F.lit(value).cast("long") for value in values)), index)


def _key(dimensions: list[int], shard: Column) -> Column:
    chosen = F.get(F.col("at"), _at(dimensions, shard).cast("int"))
    return F.shiftleft(chosen, KEY_BITS - DIGIT).bitwiseOR(F.col("rest"))


def _borders(points: DataFrame, aims: dict[int, float], slack: float) -> dict[int, int]:
    """For each node, the least key that goes to its second half.

    ``points`` has (shard, key, size), ``aims`` the bytes that the first half should get.
    """
    borders: dict[int, int] = {}
    found = dict.fromkeys(aims, (0, 0))  # the bits that are known of a border, and the bytes before them
    shift = KEY_BITS
    while found:
        known = [found.get(node, (-1, 0))[0] for node in range(max(found) + 1)]
        before = [found.get(node, (0, 0))[1] for node in range(max(found) + 1)]
        aim = F.get(F.array(*(F.lit(float(aims.get(node, 0))) for node in range(max(found) + 1))), "shard")
        last, shift = shift, max(0, shift - DIGIT)
        ranges = (points.filter(F.shiftright("key", last) == _at(known, F.col("shard")))
                  .groupBy("shard", F.shiftright("key", shift).alias("range")).agg(F.sum("size").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("shard").orderBy("range")) + _at(before, F.col("shard"))
        cut = (ranges.withColumn("upto", upto).withColumn("aim", aim)
               .filter("upto > aim and upto - size <= aim").collect())
        found = {}
        for row in cut:
            if row["size"] > slack and shift:
                found[row["shard"]] = row["range"], row["upto"] - row["size"]
            else:
                nearer = 2 * row["aim"] > 2 * row["upto"] - row["size"]
                borders[row["shard"]] = min(row["range"] + nearer << shift, LAST_KEY)
    return borders


def sharded(points: DataFrame, count: int, dimensions: int, slack: float = SLACK) -> DataFrame:
    """``points`` (at, rest, size and others) with the number of their shard."""
    placed = points.withColumn("shard", F.lit(0))
    nodes = {0: count}  # the first shard of each node, and how many it gives
    spread = None
    share = 0.0
    while any(n > 1 for n in nodes.values()):
        ends = [f(F.col("at")[k]).alias(f"{name}{k}") for k in range(dimensions)
                for name, f in (("a", F.min), ("b", F.max))]
        stats = {row["shard"]: row for row in placed.groupBy("shard").agg(F.sum("size").alias("size"), *ends).collect()}
        width = {node: [row[f"b{k}"] - row[f"a{k}"] for k in range(dimensions)] for node, row in stats.items()}
        if spread is None:
            if not stats:
                break
            spread, share = width[0], stats[0]["size"] / count
        widest = [0] * count
        for node, own in width.items():
            widest[node] = max(range(dimensions), key=lambda k: own[k] / max(1, spread[k]))
        halves = {node: n // 2 for node, n in nodes.items() if n > 1}
        aims = {node: stats[node]["size"] * half / nodes[node] for node, half in halves.items() if node in stats}
        keyed = placed.withColumn("key", _key(widest, F.col("shard")))
        borders = _borders(keyed.select("shard", "key", "size"), aims, slack * share)
        second = F.col("key") >= _at([borders.get(node, LAST_KEY) for node in range(count)], F.col("shard"))
        step = _at([halves.get(node, 0) for node in range(count)], F.col("shard")).cast("int")
        placed = keyed.withColumn("shard", F.col("shard") + F.when(second, step).otherwise(0)).drop("key")
        nodes = {first: n for node, whole in nodes.items() for half in [halves.get(node, 0)]
                 for first, n in ((node, half), (node + half, whole - half)) if n}
    return placed


def numbered(rows: DataFrame, within: str, name: str, order: list[str], count: int) -> DataFrame:
    """``rows`` with gapless numbers from 0 for each value of ``within``, in no set order.

    Rows are dealt to ``count`` groups by a hash; each group is numbered by itself, from the
    number of rows in the groups before it on.
    """
    dealt = rows.withColumn("group", F.pmod(F.xxhash64(*order), F.lit(count)).cast("int"))
    sizes = dealt.groupBy(within, "group").agg(F.count("*").alias("size_of_group"))
    before = F.sum("size_of_group").over(Window.partitionBy(within).orderBy("group")) - F.col("size_of_group")
    starts = sizes.select(within, "group", before.alias("start"))
    place = F.row_number().over(Window.partitionBy(within, "group").orderBy(*order))
    return (dealt.withColumn("place", place).join(starts, [within, "group"])
            .withColumn(name, F.col("start") + F.col("place") - 1).drop("group", "place", "start"))


def shard_documents(documents: DataFrame, count: int | None = None, target_bytes: int = 1 << 30,
                    id_col: str = "doc_id", text_col: str = "text", names: tuple[str, ...] = ("source", "lang"),
                    slack: float = SLACK) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): the shard of every row and its place there.

    There are ``count`` shards, or as many as it takes for none to exceed ``target_bytes`` by
    more than the slack. ``size`` is the text's length in UTF-8 bytes plus 1, so a null or an
    empty text has size 1. A shard is off its share by a few times ``slack`` and half a
    document at most. The dimensions are ``names`` and the size; null is a name like others.

    Rows that repeat both id and text always share a shard and get slots of their own. With
    fewer rows than shards, some shards are empty.
    """
    size = (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long")
    text = F.pmod(F.xxhash64(F.coalesce(text_col, F.lit(""))), F.lit(1 << 24)).cast("long")
    own = F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 23)).cast("long")
    points = written(documents.select(
        F.col(id_col).alias("doc_id"), size.alias("size"), F.crc32(F.coalesce(text_col, F.lit(""))).alias("text_crc32"),
        F.array(*map(nominal, names), magnitude(size)).alias("at"),
        F.shiftleft(text, 23).bitwiseOR(own).alias("rest")), "shard-points")
    total = points.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    count = count or max(1, -(-total["size"] // target_bytes))
    placed = sharded(points, count, len(names) + 1, slack).select("doc_id", "size", "text_crc32", "shard")
    return numbered(placed, "shard", "slot", ["doc_id", "text_crc32", "size"], 1 + total["rows"] // (count * GROUP_ROWS)) \
        .select("doc_id", "size", "text_crc32", "shard", "slot")
