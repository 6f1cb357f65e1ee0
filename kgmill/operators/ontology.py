"""Type inference over the class hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.functions.dims import bounded_broadcast, derived_dimension
from kgmill.functions.statements import RDF_TYPE
from kgmill.operators.graph import transitive_pairs
from kgmill.sources.ontology import read_ontology_classes
from kgmill.sources.statements import accepted_quads

ONTOLOGY = "http://kg.example/ontology/"


def class_closure(class_edges: DataFrame) -> DataFrame:
    """``(class, ancestor)`` over parent and equivalent edges, followed only as declared."""
    edges = class_edges.filter(F.col("kind").isin("parent", "equivalent")).select(
        F.col("class").alias("src"), F.col("related").alias("dst")
    )
    return transitive_pairs(edges).select(F.col("src").alias("class"), F.col("dst").alias("ancestor"))


def class_name(iri):
    """``X`` for an ontology IRI ``…/ontology/X``, else the IRI itself."""
    return F.when(iri.startswith(ONTOLOGY), iri.substr(F.lit(len(ONTOLOGY) + 1), F.lit(1 << 30))).otherwise(iri)


def infer_types(lines: DataFrame, definitions: DataFrame) -> DataFrame:
    """Every class of each typed resource: declared ones (direct) and all they reach.

    The closure is computed on the class graph, which is small and bounded by
    the ontology, then broadcast to the instance types after a size check.
    """
    declared = accepted_quads(lines).filter((F.col("predicate") == RDF_TYPE) & F.col("datatype").isNull()).select(
        "subject", class_name(F.col("value")).alias("class")
    ).distinct()
    closure = ontology_closure(definitions)
    reached = declared.join(closure, "class").select("subject", F.col("ancestor").alias("class"), F.lit(False).alias("direct"))
    both = declared.withColumn("direct", F.lit(True)).unionByName(reached)
    return both.groupBy("subject", "class").agg(F.max("direct").alias("direct"))


def ontology_closure(definitions: DataFrame) -> DataFrame:
    """:func:`class_closure` of the ontology's definition pages, derived once per session."""
    return derived_dimension("class_closure", definitions, lambda d: class_closure(read_ontology_classes(d)))


def propagate_classes(class_edges: DataFrame, mapped: DataFrame, closure: DataFrame) -> DataFrame:
    """Push class mappings down a subclass graph to unmapped nodes, stopping at mapped ones.

    ``mapped`` holds ``(class, target)`` for the nodes that carry a mapping.
    An unmapped node takes the target of its most specific mapped ancestor
    (the one with most ancestors itself); a mapped node keeps its own, so a
    mapping below another one wins for its subtree. ``closure`` is the
    ``(class, ancestor)`` table of the same graph.
    """
    nodes = class_edges.select("class").union(class_edges.select(F.col("related").alias("class"))).distinct()
    depth = closure.groupBy("class").agg(F.count("*").alias("_depth"))
    own = nodes.join(mapped, "class").select("class", "target", F.lit(0).alias("_rank"), F.lit(0).alias("_d"))
    inherited = nodes.join(mapped, "class", "left_anti").join(closure, "class").join(
        mapped.select(F.col("class").alias("ancestor"), "target"), "ancestor"
    ).join(depth.select(F.col("class").alias("ancestor"), "_depth"), "ancestor", "left").select(
        "class", "target", F.lit(1).alias("_rank"), (-F.coalesce("_depth", F.lit(0))).alias("_d")
    )
    best = own.unionByName(inherited).groupBy("class").agg(F.min_by("target", F.struct("_rank", "_d", "target")).alias("target"))
    return best.select("class", "target")


def propagate_mapped_classes(definitions: DataFrame, mapped_classes: DataFrame) -> DataFrame:
    """:func:`propagate_classes` over the ontology, each mapped class mapping to itself."""
    edges = read_ontology_classes(definitions).filter(F.col("kind") == "parent")
    mapped = mapped_classes.select("class", F.col("class").alias("target")).distinct()
    return propagate_classes(edges, mapped, ontology_closure(definitions))
