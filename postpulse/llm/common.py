"""What the text operators share: Arrow passes over rows, byte strings and written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import run_dir, ship_package

# Lower-cases A-Z and leaves every other byte, so it is the same on UTF-8 and on characters.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    This cuts the lineage: a lost executor costs its running tasks, not the work before.
    It also fixes values that a second run of the plan could number otherwise.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_columns(df: DataFrame) -> DataFrame:
    """``df`` with columns that Spark can tell from those of other tables made from the same one."""
    return df.select(*(F.col(name).alias(name) for name in df.columns))


def arrow_pass(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that never part rows of one key, from batches whose rows are clustered by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        if held:
            before = held[-1].column(held[-1].schema.get_field_index(key))[-1].as_py()
            if before != keys[0]:
                yield pa.Table.from_batches(held)
                held = []
        other = np.flatnonzero(keys != keys[-1])
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
