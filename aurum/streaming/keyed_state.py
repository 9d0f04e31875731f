"""State for streams that follow a great many keys, such as policies or claims.

A Python call for every key costs far more than the work in it.  The keys are therefore
dealt into ``BUCKETS`` groups by hash: one call handles all keys of a group that have new
rows, and what is remembered of a group is one Arrow table with a row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

BUCKETS = 1024  # fixed for the life of a checkpoint

Step = Callable[[pd.DataFrame], tuple[pd.DataFrame, pd.DataFrame]]


def _bucket_fn(key: str, step: Step):
    """The function for one bucket, built here so it ships to workers by value."""

    def fold(bucket: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else None
        known = 0 if kept is None else len(kept)
        rows = pd.concat([kept, *batches], ignore_index=True)
        rows["code"] = pd.factorize(rows[key], use_na_sentinel=False)[0]  # kept keys are unique, so theirs are 0, 1, ...
        rows["is_new"] = rows.index >= known
        last = rows["LoadedAt"][:known].reindex(rows["code"]).to_numpy()
        rows = rows[~(rows["is_new"] & (rows["LoadedAt"].to_numpy() <= last))].sort_values(["code", "is_new", "LoadedAt"])
        rows = rows[(rows["code"] != rows["code"].shift()) | (rows["LoadedAt"] != rows["LoadedAt"].shift())]
        keep, out = step(rows)
        table = pa.Table.from_pandas(keep, preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        state.update((sink.getvalue().to_pybytes(),))
        yield out

    return fold


def follow_versions(stream: DataFrame, key: str, step: Step, output: str, mode: str) -> DataFrame:
    """Run ``step`` over the versions of each ``key``, told apart and ordered by ``LoadedAt``.

    ``step`` gets the rows of many keys, ordered by key (numbered in ``code``).  A key's first row is what
    was kept of it (``is_new`` is false), if anything; its versions after that one follow, without
    copies.  It returns the row to keep for each key, with ``key`` and ``LoadedAt``, and the rows to
    put out, with the columns of ``output``.  Times are microseconds since 1970 within ``step``.
    """
    rows = stream.withColumns({"LoadedAt": F.unix_micros("LoadedAt"), "bucket": F.pmod(F.xxhash64(key), F.lit(BUCKETS))})
    columns = StructType.fromDDL(output)
    times = {c.name for c in columns if isinstance(c.dataType, TimestampType)}
    schema = StructType([StructField(c.name, LongType() if c.name in times else c.dataType) for c in columns])
    found = rows.groupBy("bucket").applyInPandasWithState(_bucket_fn(key, step), schema, "kept binary", mode, "NoTimeout")
    return found.withColumns({name: F.timestamp_micros(name) for name in times})
