"""Page-property SQL dumps (``INSERT INTO … VALUES (…),(…);`` text)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One tuple: (page, 'name', 'value' or NULL, sort key); quotes escaped by backslash.
TUPLE = "\\((\\d+),'((?:[^'\\\\]|\\\\.)*)',(?:'(?:[^'\\\\]|\\\\.)*'|NULL),(?:[^(),']*|'(?:[^'\\\\]|\\\\.)*')\\)"


def page_properties(dump_lines: DataFrame) -> DataFrame:
    """``(wiki, page_id, name)`` of every tuple in the ``INSERT INTO`` lines."""
    inserts = dump_lines.filter(F.col("line").startswith("INSERT INTO"))
    ids = F.regexp_extract_all("line", F.lit(TUPLE), 1)
    names = F.regexp_extract_all("line", F.lit(TUPLE), 2)
    return inserts.select("wiki", F.explode(F.arrays_zip(ids, names)).alias("t")).select(
        "wiki", F.col("t.0").try_cast("bigint").alias("page_id"), F.col("t.1").alias("name")
    )


def read_disambiguation_ids(dump_lines: DataFrame) -> DataFrame:
    """Distinct ids of pages having the ``disambiguation`` property."""
    return page_properties(dump_lines).filter(F.col("name") == "disambiguation").select("wiki", "page_id").distinct()


# The same tuple with the value captured (null stays unmatched in group 3).
VALUE_TUPLE = "\\((\\d+),'((?:[^'\\\\]|\\\\.)*)',(?:'((?:[^'\\\\]|\\\\.)*)'|NULL),(?:[^(),']*|'(?:[^'\\\\]|\\\\.)*')\\)"


def page_property_values(dump_lines: DataFrame) -> DataFrame:
    """``(wiki, page_id, name, value)`` of every tuple; backslash escapes in the value are resolved."""
    inserts = dump_lines.filter(F.col("line").startswith("INSERT INTO"))
    parts = [F.regexp_extract_all("line", F.lit(VALUE_TUPLE), i) for i in (1, 2, 3)]
    rows = inserts.select("wiki", F.explode(F.arrays_zip(*parts)).alias("t"))
    return rows.select(
        "wiki", F.col("t.0").try_cast("bigint").alias("page_id"), F.col("t.1").alias("name"),
        F.regexp_replace(F.col("t.2"), "\\\\(.)", "$1").alias("value"),
    )
