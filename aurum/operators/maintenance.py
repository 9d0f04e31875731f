"""Table maintenance jobs over versioned tables.

* ``compact``      rewrite many small files as fewer large ones (OPTIMIZE).
* ``zorder``       cluster rows by several columns at once (ZORDER BY).
* ``vacuum``       delete data that no version needs any more (VACUUM).
* ``verify_rewrite`` check a layout rewrite kept the rows and cut files.
* ``multiset_diff`` / ``version_diff`` rows added and removed between versions.
* ``guarded_overwrite`` overwrite, then roll back when too few rows arrive.
* ``file_skipping_stats`` how many files an equality filter has to open.

Data always moves through Spark: rewrites read the old files and write new
ones with ``coalesce`` (no shuffle) or one shuffle by file.  Only metadata and bounded samples reach the driver.
"""

from __future__ import annotations

import datetime as dt
import heapq
import math
import time

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aurum.session import hadoop_fs, made_here
from aurum.sources.warehouse import Table, utc

DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024
DEFAULT_RETENTION_HOURS = 168


# ---------------------------------------------------------------- compaction
def compact(table: Table, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES, always: bool = False) -> DataFrame:
    """Merge the current version's small files into files of about ``target_file_bytes``.

    Folders whose files already have half that size on average stay as they are, so a large
    table is not rewritten for a few small loads.  Input partitions are merged with ``coalesce``,
    a single stage without a shuffle.  When the file count would not fall, no data is written,
    and a version is recorded only with ``always``.  Returns one row: version, num_files_removed,
    num_files_added, rows_before, rows_after.
    """
    now = table.latest()
    small, files, size = [], 0, 0
    for folder in now.folders:
        found = [n for _, n in table.folder_files([folder])]
        if found and sum(found) < len(found) * target_file_bytes / 2:
            small, files, size = [*small, folder], files + len(found), size + sum(found)
    wanted = max(1, math.ceil(size / target_file_bytes))
    new, removed, added = now, 0, 0
    if wanted < files:
        folder = table.new_folder()
        rows = table.landed(table.changed(now, "OPTIMIZE", {}, folders=small))
        rows.coalesce(wanted).write.parquet(f"{table.data_dir}/{folder}")
        new = table.record([table.described(
            [*(x for x in now.folders if x not in small), folder], now.schema, "OPTIMIZE", {"targetFileBytes": target_file_bytes},
            now.num_rows if now.merge_key else None, loaded_through=now.loaded_through, merge_key=now.merge_key,
            order_by=now.order_by, landed_before=now.landed_before)])
        removed, added = files, len(table.folder_files([folder]))
    elif always:
        new = table.record([table.changed(now, "OPTIMIZE", {})])
    return table.spark.createDataFrame(
        [(new.version, removed, added, now.num_rows, new.num_rows)],
        "version bigint, num_files_removed bigint, num_files_added bigint, rows_before bigint, rows_after bigint")


# ------------------------------------------------------------------- z-order
def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return repr(value)


def _rank_tree(ref: str, bounds: list[tuple], low: int, high: int) -> str:
    """SQL for the bucket of the greatest bound at or below the value, by a balanced tree of comparisons."""
    if low == high:
        return str(bounds[low - 1][1] if low else 1)
    mid = (low + high) // 2
    return (f"CASE WHEN {ref} < {_sql_literal(bounds[mid][0])} THEN {_rank_tree(ref, bounds, low, mid)} "
            f"ELSE {_rank_tree(ref, bounds, mid + 1, high)} END")


def rank_bucket(df: DataFrame, column: str, bits: int = 8, sample_rows: int = 100_000,
                total_rows: int | None = None, seed: int = 17) -> Column:
    """Map a column to ``0 .. 2**bits - 1`` preserving order, NULL first.

    Buckets hold equal shares of the rows, as far as one value does not fill several: the values
    after a frequent one keep the bucket that their place among all rows gives.  Boundaries are
    quantiles of a seeded sample of about ``sample_rows`` values, and the mapping is a tree of
    literal comparisons that whole-stage codegen compiles.
    """
    n = total_rows if total_rows is not None else df.count()
    values = (df.select(F.col(column).alias("v")).where("v IS NOT NULL")
              .sample(withReplacement=False, fraction=min(1.0, sample_rows / max(n, 1)), seed=seed).collect())
    values = sorted(r.v for r in values)
    bounds: dict = {}
    for bucket in range(2, 2 ** bits):
        if values:
            bounds[values[(bucket - 1) * len(values) // (2 ** bits - 1)]] = bucket
    return F.expr(f"CASE WHEN `{column}` IS NULL THEN 0 ELSE {_rank_tree(f'`{column}`', list(bounds.items()), 0, len(bounds))} END")


def interleave_bits(buckets: list[Column], bits: int = 8) -> Column:
    """Z-value: bit i of column j goes to position i * k + (k - 1 - j)."""
    k = len(buckets)
    z = F.lit(0).cast("long")
    for i in range(bits):
        for j, b in enumerate(buckets):
            bit = F.shiftright(b.cast("long"), i).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, i * k + (k - 1 - j)))
    return z


def _files_by_cell(rows: dict[int, int], num_files: int) -> list[tuple[int, int, int]]:
    """(cell, its first file, its files): every cell gets one, and the fullest ones get the rest."""
    files = dict.fromkeys(sorted(rows), 1)
    waiting = [(-n, cell) for cell, n in rows.items()]
    heapq.heapify(waiting)
    for _ in range(num_files - len(files)):
        _, cell = waiting[0]
        files[cell] += 1
        heapq.heapreplace(waiting, (-rows[cell] / files[cell], cell))
    out, first = [], 0
    for cell, n in files.items():
        out.append((cell, first, n))
        first += n
    return out


def zorder_frame(df: DataFrame, columns: list[str], num_files: int, bits: int = 8,
                 total_rows: int | None = None) -> DataFrame:
    """Rows in ``num_files`` partitions along the Z-curve.

    The first bits of the Z-value make up to ``num_files`` cells, each a range of every column.  A
    file never crosses a cell's border, and the rows of a cell that holds more than its share, such
    as one account's, are spread over several files.
    """
    z = interleave_bits([rank_bucket(df, c, bits=bits, total_rows=total_rows) for c in columns], bits)
    used = min(bits * len(columns), num_files.bit_length() - 1)
    keyed = df.withColumn("__z", z).withColumn("__cell", F.shiftright("__z", bits * len(columns) - used))
    rows = dict(keyed.groupBy("__cell").count().collect())  # at most ``num_files`` cells
    if not rows:
        return df
    files = df.sparkSession.createDataFrame(_files_by_cell(rows, num_files), "__cell long, __first long, __files long")
    file = F.col("__first") + F.pmod(F.xxhash64(*df.columns), F.col("__files"))
    return (keyed.join(F.broadcast(files), "__cell").repartitionById(num_files, file.cast("int"))
            .sortWithinPartitions("__z", *columns).select(df.columns))


def zorder(table: Table, columns: list[str], num_files: int | None = None,
           target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> DataFrame:
    """Cluster the current version by ``columns`` and publish it (OPTIMIZE ZORDER BY).

    The file count defaults to the larger of the current count and
    ``ceil(bytes / target)``.  Returns the new version's rows.
    """
    now = table.latest()
    num_files = num_files or max(1, now.num_files, math.ceil(now.size_in_bytes / target_file_bytes))
    table.write(zorder_frame(table.read(), columns, num_files, total_rows=now.num_rows), "OPTIMIZE", {"zOrderBy": list(columns)})
    return table.read()


# -------------------------------------------------------------------- vacuum
def expired_folders(table: Table, cutoff: dt.datetime | None) -> list[str]:
    """Data folders that no version current after ``cutoff`` needs; without a cutoff, only the current one counts."""
    versions = table.versions()
    ends = [v.timestamp for v in versions[1:]]
    kept = {x for v, end in zip(versions, ends) if cutoff and end > cutoff for x in v.folders} | set(versions[-1].folders)
    return sorted({x for v in versions for x in v.folders} - kept)


def vacuum(table: Table, now: dt.datetime | None = None, retention_hours: float = DEFAULT_RETENTION_HOURS,
           force: bool = False) -> DataFrame:
    """Delete data that no version within the retention time needs.

    Data survives if a version using it was current at any moment after ``now - retention``, or is
    current now; with a retention of 0, only in the latter case, whatever the clocks say.  Under
    seven days, ``force`` is needed.  The history keeps all its rows and gets one for the vacuum.

    Only folders that this application wrote are deleted.  Expired ones from earlier runs are named
    in the new history row (``left``), for the storage's own clean-up rules.
    Returns (version, readable) for every version that existed before.
    """
    if retention_hours < DEFAULT_RETENTION_HOURS and not force:
        raise ValueError(f"retention of {retention_hours} hours is under {DEFAULT_RETENTION_HOURS}; "
                         "pass force=True to vacuum with it")
    cutoff = utc(now or table.wh.clock()) - dt.timedelta(hours=retention_hours) if retention_hours else None
    before, left = table.versions(), []
    for folder in expired_folders(table, cutoff):
        fs, path = hadoop_fs(table.spark, f"{table.data_dir}/{folder}")
        if f"{table.data_dir}/{folder}" in made_here:
            fs.delete(path, True)
        elif fs.exists(path):
            left.append(folder)
    table.record([table.changed(before[-1], "VACUUM", {"retentionHours": retention_hours, "left": left})])
    return table.spark.createDataFrame([(v.version, table.readable(v)) for v in before], "version bigint, readable boolean")


# -------------------------------------------------------------- comparisons
def multiset_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows with their count in ``after`` minus their count in ``before``.

    One shuffle: both sides are tagged +1/-1, unioned and grouped on every
    column (grouping treats NULLs as equal), with map-side partial sums.
    Only rows whose counts differ are returned, in column ``__delta``.
    """
    cols = before.columns
    tagged = (before.select(*cols, F.lit(-1).alias("__d"))
              .unionByName(after.select(*cols, F.lit(1).alias("__d"))))
    return (tagged.groupBy(*cols).agg(F.sum("__d").alias("__delta"))
            .where(F.col("__delta") != 0))


def version_diff(table: Table, from_version: int, to_version: int) -> DataFrame:
    """One row per occurrence added or removed between two versions."""
    diff = multiset_diff(table.read_version(from_version), table.read_version(to_version))
    cols = [c for c in diff.columns if c != "__delta"]
    return (diff
            .withColumn("change", F.when(F.col("__delta") > 0, "added").otherwise("removed"))
            .withColumn("__n", F.explode(F.sequence(F.lit(1), F.abs(F.col("__delta")))))
            .select("change", *cols))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same multiset of rows."""
    return multiset_diff(a, b).isEmpty()


def _check_query(df: DataFrame) -> list:
    return sorted(
        df.groupBy("Channel").agg(F.count(F.lit(1)).alias("n"),
                                  F.sum(F.col("Amount").try_cast("decimal(38,6)")).alias("s"))
        .collect(), key=lambda r: (r.Channel is None, r.Channel or ""))


def verify_rewrite(table: Table, before: int, after: int,
                   query=_check_query) -> DataFrame:
    """Compare two versions: file counts, row multisets, and a query's time."""
    cb, ca = table.version(before), table.version(after)
    a, b = table.read_version(before), table.read_version(after)
    t0 = time.perf_counter()
    ans_before = query(a)
    t1 = time.perf_counter()
    ans_after = query(b)
    t2 = time.perf_counter()
    if ans_before != ans_after:
        raise AssertionError("the check query answers differently after the rewrite")
    rows_equal = same_rows(a, b)
    return table.spark.createDataFrame(
        [(cb.num_files, ca.num_files, rows_equal, int((t1 - t0) * 1000), int((t2 - t1) * 1000))],
        "files_before bigint, files_after bigint, rows_equal boolean, "
        "query_ms_before bigint, query_ms_after bigint")


def guarded_overwrite(table: Table, df: DataFrame, min_ratio: float,
                      mode: str = "enforce", num_files: int | None = None) -> DataFrame:
    """Overwrite; restore the previous version if rows fall under ``min_ratio``."""
    previous = table.latest()
    loaded = table.overwrite(df, mode=mode, num_files=num_files)
    rolled_back = loaded.num_rows < min_ratio * previous.num_rows
    current = table.restore(previous.version) if rolled_back else loaded
    return table.spark.createDataFrame(
        [(loaded.version, loaded.num_rows, previous.num_rows, rolled_back, current.version)],
        "loaded_version bigint, loaded_rows bigint, previous_rows bigint, "
        "rolled_back boolean, current_version bigint")


# ------------------------------------------------------------ file skipping
def _comparable(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return col.cast("string")  # ISO text sorts like the dates
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("double")


def file_skipping_stats(df: DataFrame, column: str) -> tuple[int, float]:
    """Files in ``df``'s scan, and the mean number whose min-max range holds a value.

    The mean is over all distinct non-null values of ``column``.  Per-file
    minima and maxima are one small aggregate (one row per file).  Each
    distinct value is then located among the sorted range ends with a
    vectorised binary search inside the tasks, and only a histogram with one
    entry per range end comes back, so the cost is linear in the data and
    never pairs values with files.
    """
    dtype = df.schema[column].dataType
    v = _comparable(F.col(column), dtype)
    per_file = (df.select(F.col("_metadata.file_path").alias("f"), v.alias("v"))
                .groupBy("f").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
                .collect())
    files_total = len(per_file)
    ranges = [(r.lo, r.hi) for r in per_file if r.lo is not None]
    if not ranges:
        return files_total, 0.0
    points = sorted({x for r in ranges for x in r})
    arr = np.array(points, dtype=object if isinstance(points[0], str) else float)
    idx = {p: i for i, p in enumerate(points)}
    value_type = "string" if isinstance(points[0], str) else "double"

    def histogram(batches):
        left = np.zeros(len(arr) + 1, dtype=np.int64)
        right = np.zeros(len(arr) + 1, dtype=np.int64)
        for pdf in batches:
            vals = pdf["v"].to_numpy(dtype=arr.dtype)
            np.add.at(left, np.searchsorted(arr, vals, side="left"), 1)
            np.add.at(right, np.searchsorted(arr, vals, side="right"), 1)
        yield pd.DataFrame({"k": np.arange(len(arr) + 1), "l": left, "r": right})

    hist = (df.select(v.cast(value_type).alias("v")).where(F.col("v").isNotNull()).distinct()
            .mapInPandas(histogram, "k long, l long, r long")
            .groupBy("k").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
            .collect())
    left = np.zeros(len(arr) + 1, dtype=np.int64)
    right = np.zeros(len(arr) + 1, dtype=np.int64)
    for r in hist:
        left[r.k], right[r.k] = r.l, r.r
    distinct = int(left.sum())
    le = np.cumsum(left)   # le[j]: values <= points[j]
    lt = np.cumsum(right)  # lt[j]: values < points[j]
    covered = sum(int(le[idx[hi]] - lt[idx[lo]]) for lo, hi in ranges)
    return files_total, (covered / distinct if distinct else 0.0)
