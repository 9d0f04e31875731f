"""Nightly loads of a large table by upsert, without rewriting it every night.

A night's rows are the landing rows that arrived on one UTC day.  A run appends the rows of
all nights that are pending as one more data folder, in arrival order, and reading takes the
latest row of every key.  The history gets one version per night, so a stopped run goes on
where it ended, and a night can still be read as it was.

The last night of the run before is looked at again, since more rows may have landed on
that day; rows that the table has already are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions.cleaners import utc_date
from aurum.operators.maintenance import compact
from aurum.sources.warehouse import UTC, Table, Version


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def nightly_upsert(table: Table, rows: DataFrame, key: str, order_by: str = "LoadedAt",
                   compact_every: int | None = None, max_nights: int | None = None) -> Version:
    """Upsert every pending night of ``rows`` into ``table``; return the last version.

    ``rows`` are cleaned landing rows with ``order_by``, the time they landed; the latest row of a
    ``key`` wins, copies count once, and rows without a time are left out.  ``compact_every`` merges small files after so many nights
    and after the last.  ``max_nights`` stops after that many nights.
    """
    latest = table.latest()
    pending = rows.select(latest.schema.names)
    if latest.loaded_through:
        since = F.col(order_by) >= F.lit(_midnight(latest.loaded_through))
        known = table.landed(latest).where(since).select(key, order_by)
        pending = pending.where(since).join(known, [key, order_by], "left_anti").select(latest.schema.names)
    nights = dict(pending.groupBy(utc_date(order_by)).count().collect())  # one row per night
    days = sorted(x for x in nights if x)[:max_nights]
    if not days:
        return latest
    end = _midnight(days[-1] + dt.timedelta(days=1))
    pending = pending.where(F.col(order_by) < F.lit(end))
    first = pending.groupBy(key).agg(F.min(utc_date(order_by)).alias("night"))
    if latest.num_rows:
        first = first.join(table.landed(latest).select(key), key, "left_anti")
    new_keys = dict(first.groupBy("night").count().collect())

    folder = table.new_folder()
    pending.repartitionByRange(F.col(order_by)).sortWithinPartitions(order_by).write.parquet(f"{table.data_dir}/{folder}")
    versions, count = [], latest.num_rows
    whole = table.described([*latest.folders, folder], latest.schema, "MERGE", {}, 0, merge_key=key, order_by=order_by)
    for i, day in enumerate(days, 1):
        count += new_keys.get(day, 0)
        state = {"num_rows": count, "loaded_through": day,
                 "landed_before": _midnight(day + dt.timedelta(days=1))}
        versions.append(table.changed(whole, "MERGE", {"night": day.isoformat(), "rows": nights[day]}, **state))
        if compact_every and i % compact_every == 0 and i < len(days):  # written together, so nothing is left to merge
            versions.append(table.changed(whole, "OPTIMIZE", {"night": day.isoformat()}, **state))
    table.record(versions)
    if compact_every:
        compact(table, always=True)
    return table.latest()
