"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor repeats
    none of the work behind them, and the planner knows the table's size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(table: DataFrame, most_rows: int = 1 << 20) -> DataFrame:
    """A stored table of ids or other short keys, marked for broadcast if it has few enough rows.

    Larger tables are left to the planner, which shuffles both sides of the join. Counting the rows
    of Parquet files reads their footers only.
    """
    return F.broadcast(table) if table.count() <= most_rows else table
