"""Small dimension tables: wikis, namespaces, rules.

Dimension tables are joined to large fact tables. They are broadcast only
after a row count confirms they are small; beyond the bound the planner's
shuffle joins take over, so a misconfigured dimension cannot blow the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_ROW_LIMIT = 200_000


_SMALL: dict = {}


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else return it as is.

    The count runs once per distinct plan and session, and a small
    dimension is cached, so later jobs reuse it instead of re-deriving it.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows)
    if key not in _SMALL:
        _SMALL[key] = df.limit(max_rows + 1).count() <= max_rows
    if not _SMALL[key]:
        return df
    return F.broadcast(df.cache())


_DERIVED: dict = {}


def derived_dimension(name: str, source: DataFrame, build, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """``build(source)`` computed once per session and input plan, kept as a bounded broadcast.

    For small tables derived from fixed inputs (the class closure, the
    mapping rules) that several jobs of one run need: the derivation runs
    once, later jobs read the cached result.
    """
    key = (source.sparkSession.sparkContext.applicationId, name, source.semanticHash(), max_rows)
    if key not in _DERIVED:
        _DERIVED[key] = bounded_broadcast(build(source), max_rows)
    return _DERIVED[key]


def wiki_dim(wiki_sites: DataFrame) -> DataFrame:
    """One row per wiki with its prefixes and language code."""
    return bounded_broadcast(
        wiki_sites.select(
            "wiki", "iso_code", "resource_prefix", "property_prefix", "page_prefix", "has_mappings",
            "redirect_words", "disambiguation_templates",
        )
    )


def canonical_ns_names(ns_names: DataFrame) -> DataFrame:
    """The canonical name of each (wiki, namespace).

    Some wikis mark both their own name and the English one canonical (as
    ``Kategorie`` and ``Category``). The wiki's own name wins: the canonical
    name shared by the fewest wikis for that namespace, then the smaller name.
    """
    canon = ns_names.filter(F.col("is_canonical")).select("wiki", "ns", "name").distinct()
    spread = canon.groupBy("ns", "name").agg(F.count("*").alias("_wikis"))
    ranked = canon.join(spread, ["ns", "name"]).groupBy("wiki", "ns").agg(
        F.min(F.struct("_wikis", "name"))["name"].alias("ns_name")
    )
    return bounded_broadcast(ranked)


def ns_aliases(ns_names: DataFrame) -> DataFrame:
    """Every accepted name of a namespace, lower-cased, with its number."""
    return bounded_broadcast(
        ns_names.filter(F.col("name") != "")
        .select("wiki", F.lower("name").alias("ns_key"), "ns")
        .dropDuplicates(["wiki", "ns_key"])
    )
