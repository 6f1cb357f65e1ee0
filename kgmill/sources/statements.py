"""Line-based statement files (N-Triples and N-Quads) as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgmill.functions.statements import parse_lines

QUAD_COLUMNS = ["subject", "predicate", "value", "datatype", "language", "context"]


def _content_lines(lines: DataFrame) -> DataFrame:
    first = F.ltrim(F.col("line"), F.lit(" \t\r\n")).substr(1, 1)
    return lines.filter(~first.isin("", "#"))


def read_quads(lines: DataFrame, keep=()) -> DataFrame:
    """Parse every content line; a bad line is kept with ``rejected`` true.

    ``lines`` has ``line_id``, ``file`` and ``line``; columns named in ``keep``
    are carried along. Blank lines and comments are not statements and are
    skipped. Lines that :func:`with_parsed_quads` has read are not parsed again.
    """
    if "_quad" in lines.columns:
        return lines.select("line_id", "file", *keep, "_quad.*")
    parsed = parse_lines(_content_lines(lines), "line", keep=("line_id", "file", "line", *keep))
    return parsed.select("line_id", "file", *keep, *QUAD_COLUMNS, (~F.col("ok")).alias("rejected"))


def with_parsed_quads(lines: DataFrame) -> DataFrame:
    """The content lines with a ``_quad`` column for their text, so jobs given these lines skip the parse."""
    return read_quads(lines).select("line_id", "file", F.struct(*QUAD_COLUMNS, "rejected").alias("_quad"))


def accepted_quads(lines: DataFrame, keep=()) -> DataFrame:
    """Statements of the lines that parse."""
    return read_quads(lines, keep).filter(~F.col("rejected")).drop("rejected")


def quad_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with a reason, for the reject table."""
    t = F.trim(F.col("line"), F.lit(" \t\r\n"))
    reason = (
        F.when(t.startswith("_:"), F.lit("blank node subject"))
        .when(t.rlike("^[A-Za-z][\\w-]*:"), F.lit("prefixed name"))
        .when(~t.endswith("."), F.lit("missing final dot"))
        .when(t.rlike("^<[^>]*$|\"[^\"]*$"), F.lit("unclosed term"))
        .otherwise(F.lit("malformed statement"))
    )
    parsed = parse_lines(_content_lines(lines), "line", keep=("line_id", "file", "line"))
    return parsed.filter(~F.col("ok")).select("line_id", "file", "line", reason.alias("reason"))


def read_statement_files(spark: SparkSession, paths) -> DataFrame:
    """Read statement files (plain or compressed) into ``line_id, file, line`` rows."""
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("_start"),
    )
    return raw.select(
        (F.col("_start") * 65536 + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("line_id"),
        "file", "line",
    )
