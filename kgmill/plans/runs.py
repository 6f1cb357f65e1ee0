"""Whole runs: many extractors over one dump, post-processing of statement files,
entity extraction, and the writer that routes statements to dataset files.

Every extractor returns statements in one layout, ``wiki, page_id, dataset,
subject, predicate, value, datatype, language`` (a null datatype marks an
IRI object), so a run is a union of extractor plans followed by one
deduplication and one partitioned write. Outputs go under a fresh folder in
the session's shared checkpoint folder unless a path is given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgmill.functions.iri import iri_to_uri
from kgmill.llm.stored import stored
from kgmill.operators import abstracts, claim_mapping, entities, facts, links, mappings, pages, quadsets, statements, templates
from kgmill.operators.statements import render_ntriples
from kgmill.session import reliable_checkpoint, scratch_path
from kgmill.sources.dump import CURRENT, current_revisions
from kgmill.sources.entities import ENTITY_BASE, parsed_entities
from kgmill.sources.statements import accepted_quads, with_parsed_quads

STATEMENT = ["wiki", "page_id", "dataset", "subject", "predicate", "value", "datatype", "language"]

#: Entities whose statements one task sorts and writes.
ENTITIES_PER_TASK = 1 << 14


def as_statements(df: DataFrame, dataset: str | None = None, value: str = "value") -> DataFrame:
    """An extractor's output in the common statement layout; missing columns are null."""
    cols = {c: (F.col(c) if c in df.columns else F.lit(None).cast("string")) for c in STATEMENT}
    cols["page_id"] = F.col("page_id").cast("bigint") if "page_id" in df.columns else F.lit(None).cast("bigint")
    cols["value"] = F.col(value)
    if dataset is not None:
        cols["dataset"] = F.lit(dataset)
    return df.select(*[cols[c].alias(c) for c in STATEMENT])


def extract_all(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame, definitions: DataFrame,
                unit_defs: DataFrame) -> DataFrame:
    """Statements of every page extractor over a dump, in the common layout.

    Links, abstracts and mapped resources are worked out once for the extractors that share them.
    """
    found = stored(links.content_links(revisions), "links")
    longs = stored(abstracts.long_abstracts(revisions, wiki_sites), "abstracts")
    instances = mappings.mapped_instances(revisions, definitions, wiki_sites, ns_names)
    parts = [
        as_statements(pages.page_labels(revisions, wiki_sites)),
        as_statements(pages.page_identity(revisions, wiki_sites), "page_ids"),
        as_statements(pages.article_links(revisions, wiki_sites), "article_links"),
        as_statements(links.page_links(revisions, wiki_sites, ns_names, found), "page_links", value="object"),
        as_statements(links.external_links(revisions, wiki_sites, found), "external_links", value="object"),
        as_statements(templates.infobox_properties(revisions, wiki_sites, ns_names, unit_defs), "infobox_properties"),
        as_statements(templates.template_usage(revisions, wiki_sites, ns_names)),
        as_statements(templates.citations(revisions, wiki_sites, ns_names), "citations"),
        as_statements(facts.page_coordinates(revisions, wiki_sites, ns_names), "geo_coordinates"),
        as_statements(facts.person_data(revisions, wiki_sites, ns_names), "persondata"),
        as_statements(facts.homepages(revisions, wiki_sites, ns_names), "homepages"),
        as_statements(longs, "long_abstracts"),
        as_statements(abstracts.short_abstracts(revisions, wiki_sites, longs=longs), "short_abstracts"),
        as_statements(mappings.map_templates(revisions, definitions, wiki_sites, ns_names, instances)),
        as_statements(mappings.map_properties(revisions, definitions, wiki_sites, ns_names, unit_defs, instances)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def iri_policy(statements_df: DataFrame, max_length: int = 500) -> DataFrame:
    """Per-position IRI policy with a ``rejected`` flag.

    Subject, predicate and IRI objects over ``max_length`` characters,
    without a scheme, or holding spaces or characters IRIs cannot carry are
    rejected; accepted ones are written as URIs (non-ASCII percent-encoded).
    """
    ok = _iri_ok(F.col("subject"), max_length) & _iri_ok(F.col("predicate"), max_length) & (
        F.col("datatype").isNotNull() | _iri_ok(F.col("value"), max_length)
    )
    flagged = statements_df.withColumn("rejected", ~ok)
    return flagged.withColumn("subject", F.when(ok, iri_to_uri("subject")).otherwise(F.col("subject"))).withColumn(
        "predicate", F.when(ok, iri_to_uri("predicate")).otherwise(F.col("predicate"))
    ).withColumn("value", F.when(ok & F.col("datatype").isNull(), iri_to_uri("value")).otherwise(F.col("value")))


def apply_iri_policy(statements_df: DataFrame, max_length: int = 500) -> DataFrame:
    """:func:`iri_policy` with the rejected statements dropped."""
    return iri_policy(statements_df, max_length).filter(~F.col("rejected")).drop("rejected")


def transform_quads(quads: DataFrame, fn) -> DataFrame:
    """Rewrite statements with ``fn``, a column function from one statement struct to an array of them.

    ``fn`` receives ``struct(subject, predicate, value, datatype, language, context)``
    and returns an array of structs with the same fields (empty to drop the
    statement, several to fan out). It runs inside the JVM plan via ``inline``.
    """
    fields = ["subject", "predicate", "value", "datatype", "language", "context"]
    keep = [c for c in quads.columns if c not in fields]
    return quads.select(*keep, F.inline(fn(F.struct(*fields))))


def uri_statements(statement: Column) -> Column:
    """Example rewrite: drop statements about blank nodes, write the IRIs of the rest as URIs."""
    rewritten = F.struct(
        iri_to_uri(statement["subject"]).alias("subject"), iri_to_uri(statement["predicate"]).alias("predicate"),
        F.when(statement["datatype"].isNull(), iri_to_uri(statement["value"])).otherwise(statement["value"]).alias("value"),
        statement["datatype"].alias("datatype"), statement["language"].alias("language"), statement["context"].alias("context"),
    )
    return F.filter(F.array(rewritten), lambda _: ~statement["subject"].startswith("_:"))


def _iri_ok(c, max_length):
    return c.isNotNull() & (F.length(c) <= max_length) & c.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") & ~c.rlike("[ <>\"{}|\\\\^`]")


def write_datasets(statements_df: DataFrame, path: str, datasets=None, formats=("nt",), compression: str = "gzip") -> None:
    """Route statements to ``{path}/{format}/wiki=…/dataset=…`` files, compressed.

    Datasets not in ``datasets`` (when given) are dropped. ``nt`` writes
    N-Triples lines, ``json`` RDF/JSON objects. Each format's folder gets
    Spark's ``_SUCCESS`` marker when its write completes; the write is
    partitioned by wiki and dataset, so no task sees more than its share.
    """
    chosen = statements_df if datasets is None else statements_df.filter(F.col("dataset").isin(list(datasets)))
    for fmt in formats:
        if fmt == "nt":
            text = render_ntriples(chosen).select("wiki", "dataset", F.col("line").alias("value"))
        elif fmt == "json":
            text = chosen.select("wiki", "dataset", quadsets.rdf_json(chosen).alias("value"))
        else:
            raise ValueError(f"unknown format {fmt}")
        text.write.partitionBy("wiki", "dataset").option("compression", compression).mode("errorifexists").text(f"{path}/{fmt}")


def written_summary(spark: SparkSession, path: str, formats=("nt",)) -> DataFrame:
    """Lines per format, wiki and dataset in a folder written by :func:`write_datasets`."""
    out = None
    for fmt in formats:
        part = spark.read.text(f"{path}/{fmt}").groupBy("wiki", "dataset").agg(F.count("*").alias("lines")).withColumn(
            "format", F.lit(fmt)
        )
        out = part if out is None else out.unionByName(part)
    return out.select("format", "wiki", "dataset", "lines")


def parsed_pages(revisions: DataFrame) -> DataFrame:
    """Current pages with their template calls parsed, written once to the checkpoint folder.

    Every extractor of a run reads this table, so current pages are found and
    parsed once per run, and each extractor reads only the columns it needs.
    """
    parsed = templates.with_parsed_calls(current_revisions(revisions))
    return stored(parsed.withColumn(CURRENT, F.lit(True)), "parsed-pages")


def run_extractors(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame, definitions: DataFrame,
                   unit_defs: DataFrame) -> DataFrame:
    """All extractors over pages parsed once, as one union of statements."""
    return extract_all(parsed_pages(revisions), wiki_sites, ns_names, definitions, unit_defs)


def batch_extraction(spark: SparkSession, revisions, wiki_sites, ns_names, definitions, unit_defs,
                     path: str | None = None, formats=("nt",)) -> DataFrame:
    """A whole dump run: extract every dataset, deduplicate, apply the IRI policy and write.

    Pages are parsed once for all extractors. Returns the written line
    counts per format, wiki and dataset.
    """
    path = path or scratch_path(spark, "batch-extraction")
    extracted = run_extractors(revisions, wiki_sites, ns_names, definitions, unit_defs)
    unique = extracted.dropDuplicates(["wiki", "dataset", "subject", "predicate", "value", "datatype", "language"])
    write_datasets(apply_iri_policy(unique), path, formats=formats)
    return written_summary(spark, path, formats)


def extraction_report(revisions: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Pages processed and failed per wiki.

    A page fails when it cannot be extracted: a blank or invalid title, or
    no text. Failing pages are counted, never thrown, so one bad page does
    not stop the run; ``statements`` counts what the label and link
    extractors produced from the pages that passed.
    """
    cur = current_revisions(revisions)
    bad_title = (F.length(F.trim(F.coalesce("title", F.lit("")))) == 0) | F.col("title").rlike("[\\[\\]{}|<>]")
    failed = bad_title | F.col("text").isNull()
    per_wiki = cur.groupBy("wiki").agg(
        F.count("*").alias("pages"), F.count_if(~failed).alias("processed"), F.count_if(failed).alias("failed")
    )
    links_per_wiki = links.page_links(revisions, wiki_sites, ns_names).groupBy("wiki").agg(F.count("*").alias("statements"))
    return per_wiki.join(links_per_wiki, "wiki", "left").select(
        "wiki", "pages", "processed", "failed", F.coalesce("statements", F.lit(0)).alias("statements")
    )


def statement_post_processing(spark: SparkSession, lines: DataFrame, definitions: DataFrame, wiki_sites: DataFrame,
                              path: str | None = None) -> DataFrame:
    """Post-process statement files: close redirects, rewrite objects, drop type-inconsistent
    facts, canonicalise to English IRIs and write the results.

    ``mappingbased_objects`` holds the facts under their own wiki's IRIs, and
    ``mappingbased_objects_canonical`` those of other languages that could be
    moved onto English ones. Lines are parsed once for all steps. Returns the written line counts per
    dataset.
    """
    path = path or scratch_path(spark, "post-processing")
    lines = reliable_checkpoint(with_parsed_quads(lines))
    rewritten = statements.rewrite_objects(lines).select("line_id", F.col("value").alias("_new"))
    quads = accepted_quads(lines).filter(F.col("file").startswith("mappingbased_objects_"))
    quads = quads.join(rewritten, "line_id", "left").withColumn("value", F.coalesce("_new", "value")).drop("_new")
    flagged = quadsets.check_type_consistency(lines, definitions).select("line_id")
    consistent = reliable_checkpoint(quads.join(flagged, "line_id", "left_anti").withColumn("wiki", statements.file_wiki()))
    canonical = statements.canonical_facts(consistent, statements.links_into(lines, wiki_sites), wiki_sites)
    out = as_statements(consistent, "mappingbased_objects").unionByName(as_statements(canonical, "mappingbased_objects_canonical"))
    write_datasets(out.distinct(), path)
    return written_summary(spark, path)


def entity_extraction(spark: SparkSession, docs: DataFrame, wiki_sites: DataFrame, claim_rules: DataFrame,
                      definitions: DataFrame, path: str | None = None) -> DataFrame:
    """A whole entity run: terms, site links, claims, reified claims, references and mapped facts into datasets.

    Documents are decoded once for all of them. Returns the written line counts per dataset.
    """
    path = path or scratch_path(spark, "entity-extraction")
    docs = stored(parsed_entities(docs), "entities")
    parts = [
        as_statements(entities.entity_terms(docs, wiki_sites).withColumn("wiki", F.lit("wikidata")), "entity_terms"),
        as_statements(entities.entity_same_as(docs, wiki_sites).select(
            F.lit("wikidata").alias("wiki"), F.concat(F.lit(ENTITY_BASE), F.col("id")).alias("subject"),
            F.lit("http://www.w3.org/2002/07/owl#sameAs").alias("predicate"), F.col("page").alias("value"),
        ), "entity_same_as"),
        as_statements(entities.entity_claims(docs).withColumn("wiki", F.lit("wikidata")), "entity_claims"),
        as_statements(entities.reify_claims(docs).withColumn("wiki", F.lit("wikidata")), "reified_claims"),
        as_statements(entities.claim_references(docs).withColumn("wiki", F.lit("wikidata")), "claim_references"),
        as_statements(claim_mapping.map_claims(docs, claim_rules, definitions).withColumn("wiki", F.lit("wikidata")), "mapped_claims"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Removing repeats and writing both sort a task's statements, so their number must not grow with the table.
    tasks = max(spark.sparkContext.defaultParallelism, docs.count() // ENTITIES_PER_TASK + 1)
    out = out.repartition(tasks, "subject")
    write_datasets(out.dropDuplicates(["dataset", "subject", "predicate", "value", "datatype", "language"]), path)
    return written_summary(spark, path)
