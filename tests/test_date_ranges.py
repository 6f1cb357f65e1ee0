"""Written date ranges as infoboxes hold them."""

import pytest
from pyspark.sql import functions as F

from kgmill.functions.values import date_lexical
from kgmill.operators.mappings import NEXT_RANGE, read_range


@pytest.mark.parametrize("raw, start, end", [
    ("1995-2002", "1995", "2002"), ("1990–2000", "1990", "2000"), ("unknown; 1990–2000", "1990", "2000"),
    ("January 5, 1990 – March 3, 1995", "1990-01-05", "1995-03-03"), ("1990–2000, 2003–2005", "1990", "2000"),
    ("1918–present", "1918", None), ("1990-01-02", "1990-01-02", None),
])
def test_first_valid_range(spark, raw, start, end):
    df = spark.createDataFrame([(raw,)], "value string")
    ranges = F.filter(F.transform(F.split("value", NEXT_RANGE), read_range), lambda r: r["start"].isNotNull())
    row = df.select(F.get(ranges, F.lit(0)).alias("r")).select(date_lexical(F.col("r.start")), date_lexical(F.col("r.end"))).first()
    assert tuple(row) == (start, end)
