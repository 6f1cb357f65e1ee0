"""Jobs over parsed statement files: counts, profiles, set operations, rewrites.

Input is the ``statement_lines`` table (``line_id, file, line``); each job
parses it with :func:`kgmill.sources.statements.accepted_quads`, so the parse
is a projection fused into the scan. File names carry the dataset and wiki:
``{dataset}_{wiki}.ttl`` or ``.tql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kgmill.functions.dims import wiki_dim
from kgmill.functions.iri import escape_non_ascii, iri_to_uri
from kgmill.functions.statements import OWL_SAMEAS, RDF_TYPE, RDFS_SEEALSO, XSD_STRING
from kgmill.functions.text import decode_html_entities
from kgmill.operators.graph import closed_map, resolve_chains
from kgmill.sources.statements import accepted_quads

REDIRECTS_PREDICATE = "http://kg.example/ontology/wikiPageRedirects"
IDENTITY = ["subject", "predicate", "value", "datatype", "language"]


def file_wiki(file_col="file"):
    """The wiki code at the end of a statement file name (``…_xx.ttl``)."""
    return F.regexp_extract(F.col(file_col), "_([A-Za-z-]+)\\.[A-Za-z0-9.]+$", 1)


def file_dataset(file_col="file"):
    """The dataset name of a statement file (``mappingbased_objects`` in ``mappingbased_objects_en.tql``)."""
    return F.regexp_extract(F.col(file_col), "^(.*)_[A-Za-z-]+\\.[A-Za-z0-9.]+$", 1)


def count_types(lines: DataFrame) -> DataFrame:
    """Type statements per class per wiki and over all wikis (``wiki = 'all'``).

    Repeats count once per (subject, class). The per-wiki and overall counts
    come from one pass with grouping sets over the distinct pairs.
    """
    types = accepted_quads(lines).filter(
        (F.col("predicate") == RDF_TYPE) & F.col("file").startswith("instance_types_")
    ).select(file_wiki().alias("wiki"), "subject", F.col("value").alias("class")).distinct()
    per_wiki = types.groupBy("wiki", "class").agg(F.count("*").alias("statements"))
    overall = types.select("subject", "class").distinct().groupBy("class").agg(F.count("*").alias("statements"))
    return per_wiki.unionByName(overall.select(F.lit("all").alias("wiki"), "class", "statements")).orderBy("class", "wiki")


def dataset_profile(lines: DataFrame) -> DataFrame:
    """Per statement file: statements, UTF-8 bytes and distinct subjects, predicates, objects."""
    q = accepted_quads(lines, keep=("line",))
    obj = F.struct("value", "datatype", "language")
    return q.groupBy("file").agg(
        F.count("*").alias("statements"),
        F.sum(F.octet_length("line")).cast("bigint").alias("bytes"),
        F.count_distinct("subject").alias("subjects"),
        F.count_distinct("predicate").alias("predicates"),
        F.count_distinct(obj).alias("objects"),
    )


def dedup_quads(lines: DataFrame) -> DataFrame:
    """Equal statements within one file collapse to the first (smallest ``line_id``).

    Identity ignores the context; nulls are equal. Equal statements of
    different files survive. ``min_by`` aggregates map-side, so a statement
    repeated a million times costs one row per task before the shuffle.
    """
    q = accepted_quads(lines)
    keep = F.min_by(F.struct("line_id", "context"), "line_id")
    return q.groupBy("file", *IDENTITY).agg(keep.alias("k")).select(
        "file", F.col("k.line_id").alias("line_id"), *IDENTITY, F.col("k.context").alias("context")
    )


def sort_quads(lines: DataFrame) -> DataFrame:
    """Statements in (subject, predicate, value, datatype, language, line_id) order with a rank.

    The order comes from a range-partitioned sort. The rank is the row's
    index within its sorted partition plus the sizes of the partitions before
    it; the offsets table has one row per partition, so broadcasting it is
    bounded, and no task ever holds more than its own range.
    """
    q = accepted_quads(lines).select("line_id", *IDENTITY)
    order = [F.col(c).asc_nulls_first() for c in IDENTITY] + [F.col("line_id").asc()]
    ordered = q.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_idx"),
    )
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return ordered.join(F.broadcast(offsets), "_part").select(
        "line_id", *IDENTITY, (F.col("_off") + F.col("_idx") + 1).cast("bigint").alias("rank")
    )


def iri_uri_links(lines: DataFrame) -> DataFrame:
    """Each distinct subject IRI and its ASCII URI form, where they differ."""
    subjects = accepted_quads(lines).select(F.col("subject").alias("iri")).distinct()
    return subjects.select("iri", iri_to_uri("iri").alias("uri")).filter(F.col("iri") != F.col("uri"))


def repair_literals(lines: DataFrame) -> DataFrame:
    """Literal values with HTML character references decoded and ``div`` tags removed."""
    lits = accepted_quads(lines).filter(F.col("datatype").isNotNull())
    repaired = F.regexp_replace(decode_html_entities(F.col("value")), "(?i)<div\\b[^>]*>|</div\\s*>", "")
    return lits.select("line_id", repaired.alias("value"), (repaired != F.col("value")).alias("changed"))


def _nt_literal(value):
    escaped = F.regexp_replace(F.regexp_replace(value, "\\\\", "\\\\\\\\"), "\"", "\\\\\"")
    escaped = F.regexp_replace(F.regexp_replace(F.regexp_replace(escaped, "\n", "\\\\n"), "\r", "\\\\r"), "\t", "\\\\t")
    return escape_non_ascii(escaped)


def _bad_iri(iri):
    return ~iri.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | iri.rlike("[ <>\"]")


def render_ntriples(quads: DataFrame) -> DataFrame:
    """One N-Triples line per statement (context dropped).

    ``xsd:string`` stays implicit; all characters above U+007E are escaped.
    A statement with an IRI lacking a scheme or holding a space, ``<``,
    ``>`` or ``"`` is rendered behind ``# `` so the file stays loadable.
    """
    def iri(c):
        return F.concat(F.lit("<"), escape_non_ascii(c), F.lit(">"))

    lit = F.concat(F.lit("\""), _nt_literal(F.col("value")), F.lit("\""))
    obj = (
        F.when(F.col("datatype").isNull(), iri(F.col("value")))
        .when(F.col("language").isNotNull(), F.concat(lit, F.lit("@"), F.col("language")))
        .when(F.col("datatype") == XSD_STRING, lit)
        .otherwise(F.concat(lit, F.lit("^^"), iri(F.col("datatype"))))
    )
    text = F.concat_ws(" ", iri(F.col("subject")), iri(F.col("predicate")), obj, F.lit("."))
    bad = _bad_iri(F.col("subject")) | _bad_iri(F.col("predicate")) | (
        F.col("datatype").isNull() & _bad_iri(F.col("value"))
    )
    return quads.withColumn("line", F.when(bad, F.concat(F.lit("# "), text)).otherwise(text))


def write_rdf_lines(lines: DataFrame) -> DataFrame:
    """N-Triples rendering of every accepted statement, keyed by its line id."""
    return render_ntriples(accepted_quads(lines)).select("line_id", "line")


def write_line_files(lines: DataFrame, path: str) -> None:
    """Write the accepted statements as compressed N-Triples under ``{path}/dataset=…``, one folder for each source file.

    Spark adds the ``_SUCCESS`` marker once all files are complete.
    """
    render_ntriples(accepted_quads(lines)).select(F.col("file").alias("dataset"), "line").write.partitionBy("dataset").option(
        "compression", "gzip").text(path)


def redirect_edges(lines: DataFrame) -> DataFrame:
    """Distinct redirect edges of the ``redirects_*`` statement files."""
    return accepted_quads(lines).filter(
        F.col("file").startswith("redirects_") & (F.col("predicate") == REDIRECTS_PREDICATE)
    ).select(F.col("subject").alias("source"), F.col("value").alias("target")).distinct()


def transitive_redirects(lines: DataFrame) -> DataFrame:
    """Each redirect source mapped to the end of its chain; cycles reported."""
    return resolve_chains(redirect_edges(lines))


def rewrite_objects(lines: DataFrame) -> DataFrame:
    """IRI objects of ``mappingbased_objects_*`` replaced through the closed redirect map."""
    rmap = closed_map(transitive_redirects(lines)).select(F.col("source").alias("_s"), F.col("target").alias("_t"))
    q = accepted_quads(lines).filter(F.col("file").startswith("mappingbased_objects_"))
    j = q.join(rmap, (F.col("value") == F.col("_s")) & F.col("datatype").isNull(), "left")
    return j.select(
        "line_id", "subject", "predicate", F.coalesce("_t", "value").alias("value"),
        F.when(F.col("_t").isNotNull(), F.col("value")).alias("old_value"),
    )


def rewrite_subjects(lines: DataFrame) -> DataFrame:
    """Subjects of ``mappingbased_*`` files replaced through the closed redirect map."""
    rmap = closed_map(transitive_redirects(lines)).select(F.col("source").alias("_s"), F.col("target").alias("_t"))
    q = accepted_quads(lines).filter(F.col("file").startswith("mappingbased_"))
    j = q.join(rmap, F.col("subject") == F.col("_s"), "left")
    return j.select(
        "line_id", F.coalesce("_t", "subject").alias("subject"), "predicate", "value", "context",
        F.when(F.col("_t").isNotNull(), F.col("subject")).alias("old_subject"),
    )


def prefix_key(iri):
    """``scheme://host/segment/`` of an IRI: the shape of every resource prefix."""
    return F.regexp_extract(iri, "^([A-Za-z][A-Za-z0-9+.-]*://[^/]*/[^/]*/)", 1)


def canonicalize_iris(lines: DataFrame, wiki_sites: DataFrame, target_wiki: str = "en") -> DataFrame:
    """Move each language's ``mappingbased_objects`` facts onto ``target_wiki`` IRIs.

    A local IRI maps to its smallest same-as link into the target wiki. Rows
    whose local subject (or local IRI object) has no mapping are dropped;
    other IRIs and literals are kept. All joins are equi-joins: the mapping
    on (wiki, IRI), the prefixes on their key.
    """
    facts = accepted_quads(lines).filter(F.col("file").startswith("mappingbased_objects_")).withColumn("wiki", file_wiki())
    moved = canonical_facts(facts, links_into(lines, wiki_sites, target_wiki), wiki_sites, target_wiki)
    return moved.select("line_id", "subject", "predicate", "value")


def links_into(lines: DataFrame, wiki_sites: DataFrame, target_wiki: str = "en") -> DataFrame:
    """``(wiki, iri, to)``: the smallest same-as link of each other wiki's IRI into ``target_wiki``."""
    target = wiki_dim(wiki_sites).filter(F.col("wiki") == target_wiki).select(
        prefix_key(F.col("resource_prefix")).alias("_key"), F.col("resource_prefix").alias("_tp")
    )
    links = accepted_quads(lines).filter(
        F.col("file").startswith("interlanguage_links_") & (F.col("predicate") == OWL_SAMEAS) & F.col("datatype").isNull()
    ).withColumn("wiki", file_wiki()).filter(F.col("wiki") != target_wiki)
    return (
        links.withColumn("_key", prefix_key(F.col("value"))).join(target, "_key")
        .filter(F.col("value").startswith(F.col("_tp")))
        .groupBy("wiki", F.col("subject").alias("iri")).agg(F.min("value").alias("to"))
    )


def canonical_facts(facts: DataFrame, links: DataFrame, wiki_sites: DataFrame, target_wiki: str = "en") -> DataFrame:
    """``facts`` of other wikis with subjects and IRI objects moved along ``links`` (see :func:`links_into`).

    Facts with a local IRI that has no link are left out.
    """
    prefixes = wiki_dim(wiki_sites).select("wiki", F.col("resource_prefix").alias("_lp"))
    smap = links.select(F.col("wiki").alias("_sw"), F.col("iri").alias("_ss"), F.col("to").alias("_sto"))
    omap = links.select(F.col("wiki").alias("_ow"), F.col("iri").alias("_os"), F.col("to").alias("_oto"))
    j = facts.filter(F.col("wiki") != target_wiki).join(prefixes, "wiki")
    j = j.join(smap, (F.col("wiki") == F.col("_sw")) & (F.col("subject") == F.col("_ss")), "left")
    j = j.join(omap, (F.col("wiki") == F.col("_ow")) & (F.col("value") == F.col("_os")) & F.col("datatype").isNull(), "left")
    subj_local = F.col("subject").startswith(F.col("_lp"))
    obj_local = F.col("datatype").isNull() & F.col("value").startswith(F.col("_lp"))
    kept = j.filter((~subj_local | F.col("_sto").isNotNull()) & (~obj_local | F.col("_oto").isNotNull()))
    subject = F.when(subj_local, F.col("_sto")).otherwise(F.col("subject"))
    value = F.when(obj_local, F.col("_oto")).otherwise(F.col("value"))
    return kept.select(*[{"subject": subject, "value": value}.get(c, F.col(c)).alias(c) for c in facts.columns])


def reciprocal_links(lines: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """Language links as ``owl:sameAs`` when the inverse exists, else ``rdfs:seeAlso``.

    The inverse test is a self left-join on the swapped pair; both sides are
    distinct edges, so no pair can multiply.
    """
    prefixes = wiki_dim(wiki_sites).filter("has_mappings").select(
        prefix_key(F.col("resource_prefix")).alias("_key"), F.col("resource_prefix").alias("_p")
    )
    links = (
        accepted_quads(lines)
        .filter(F.col("file").startswith("interlanguage_links_") & (F.col("predicate") == OWL_SAMEAS) & F.col("datatype").isNull())
        .select("subject", F.col("value").alias("object"))
        .distinct()
    )
    kept = links.join(
        prefixes, (prefix_key(F.col("object")) == F.col("_key")) & F.col("object").startswith(F.col("_p")), "left_semi"
    )
    inverse = links.select(F.col("object").alias("_is"), F.col("subject").alias("_io"))
    j = kept.join(inverse, (F.col("subject") == F.col("_is")) & (F.col("object") == F.col("_io")), "left")
    return j.select(
        "subject", "object",
        F.when(F.col("_is").isNotNull(), F.lit(OWL_SAMEAS)).otherwise(F.lit(RDFS_SEEALSO)).alias("predicate"),
    )
