"""Tables that a streaming job keeps up to date in place, whatever the number of micro-batches.

A table is a folder of a few numbered parts, written again in turn, and a small file
``current`` that names the parts in use. A batch writes its part first and then replaces
this file in one step, so a reader finds the table as it was after some batch, never half
of one, and a crash between the two leaves the table as it was. ``current`` also holds the
batch id, so a batch that is run again after a restart is not applied twice.

One job writes a table; anyone may read it. A DataFrame of a table has to be used before
its parts are written again, which takes several batches.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _read_current(spark: SparkSession, folder: str) -> dict:
    """What ``current`` in the folder says; empty for a new table."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/current")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return {}
    stream = files.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _replace_current(spark: SparkSession, folder: str, content: dict) -> None:
    """Writes ``current`` beside the old one and renames it, so that it always is one or the other."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    new, path = hadoop.Path(f"{folder}/next"), hadoop.Path(f"{folder}/current")
    stream = new.getFileSystem(conf).create(new, True)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(path.toUri(), conf).rename(new, path, options)


def _schema(schema: T.StructType | str) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)


class SnapshotTable:
    """A small table that every batch replaces as a whole, such as a feed.

    The last ``kept`` versions stay on disk: a batch that is run again starts from the one
    before it, and readers have time to finish.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType | str, kept: int = 4):
        self.spark, self.folder, self.schema, self.kept = spark, folder, _schema(schema), kept

    def _versions(self) -> dict[int, int]:
        """The part of each batch whose version is on disk."""
        return {int(batch): part for batch, part in _read_current(self.spark, self.folder).get("parts", {}).items()}

    def _load(self, part: int | None) -> DataFrame:
        if part is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/part-{part}")

    def before(self, batch_id: int) -> DataFrame:
        """The table as it was before a batch."""
        versions = self._versions()
        return self._load(versions.get(max((b for b in versions if b < batch_id), default=-1)))

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Makes ``rows`` the table after a batch, unless that batch is already in it."""
        versions = self._versions()
        if batch_id in versions:
            return
        part = next(p for p in range(self.kept + 1) if p not in versions.values())
        rows.write.mode("overwrite").parquet(f"{self.folder}/part-{part}")
        versions[batch_id] = part
        last = sorted(versions)[-self.kept:]
        _replace_current(self.spark, self.folder, {"parts": {batch: versions[batch] for batch in last}})

    def read(self) -> DataFrame:
        versions = self._versions()
        return self._load(versions.get(max(versions, default=-1)))


class TotalsTable:
    """Totals by key, in a base with one row a key and a small part for each batch since.

    A batch adds the counts of its own rows only. After ``merge_every`` batches a thread adds
    the parts up into a new base while the stream goes on; ``merge`` does so at once. There are
    two bases, written in turn. The parts of merged batches are written again by later ones.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str], schema: T.StructType | str,
                 total: str = "n", merge_every: int = 32):
        self.spark, self.folder, self.keys, self.total = spark, folder, list(keys), total
        self.schema, self.merge_every = _schema(schema), merge_every
        self._lock = threading.Lock()  # around each change of ``current``
        self._merging: threading.Thread | None = None
        self._error: Exception | None = None

    def _current(self) -> dict:
        return {"base": None, "last": -1, "new": [], "free": [], "parts": 0} | _read_current(self.spark, self.folder)

    def _rows(self, current: dict) -> DataFrame:
        folders = [f"{self.folder}/part-{part}" for part in current["new"]]
        if current["base"] is not None:
            folders.append(f"{self.folder}/base-{current['base']}")
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _summed(self, rows: DataFrame) -> DataFrame:
        return (rows.groupBy(*self.keys).agg(F.sum(self.total).cast("bigint").alias(self.total))
                .select(*self.schema.names))

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Adds the counts of a batch, unless they are already in the table."""
        if self._error:
            raise self._error
        current = self._current()
        if batch_id <= current["last"]:
            return
        # Parts rest for a while before they are written again, for readers that still use them.
        part = current["free"][0] if len(current["free"]) > self.merge_every else current["parts"]
        counts.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.folder}/part-{part}")
        with self._lock:
            current = self._current()
            if part in current["free"]:
                current["free"].remove(part)
            current |= {"last": batch_id, "new": [*current["new"], part], "parts": max(current["parts"], part + 1)}
            _replace_current(self.spark, self.folder, current)
        if len(current["new"]) >= self.merge_every and not (self._merging and self._merging.is_alive()):
            self._merging = threading.Thread(target=self._merge_aside, daemon=True)
            self._merging.start()

    def _merge_aside(self) -> None:
        try:
            self._merge()
        except Exception as error:  # for the stream's own thread, which raises it at the next batch
            self._error = error

    def _merge(self) -> None:
        merged = self._current()
        if not merged["new"]:
            return
        base = 0 if merged["base"] is None else 1 - merged["base"]
        self._summed(self._rows(merged)).write.mode("overwrite").parquet(f"{self.folder}/base-{base}")
        with self._lock:
            current = self._current()
            current |= {"base": base, "new": [part for part in current["new"] if part not in merged["new"]],
                        "free": current["free"] + merged["new"]}
            _replace_current(self.spark, self.folder, current)

    def merge(self) -> None:
        """Leaves one row a key, all in the base."""
        if self._merging:
            self._merging.join()
        if self._error:
            raise self._error
        self._merge()

    def read(self) -> DataFrame:
        """One row for each key with its total."""
        current = self._current()
        return self._summed(self._rows(current)) if current["new"] else self._rows(current)
