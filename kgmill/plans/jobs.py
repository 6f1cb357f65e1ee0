"""One entry point per job over the tables of an input folder.

Each function takes a session and the folder holding the Parquet tables
(``page_revisions.parquet``, ``statement_lines.parquet`` …) and returns the
job's result as a lazy DataFrame. They only read tables and call operators.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from kgmill.operators import abstracts, cells, claim_mapping, entities, facts, linking, links, mappings, mentions, node_mappings, ontology, pages, quadsets, revisions, statements, templates, titles, values
from kgmill.sources import ontology as ontology_source
from kgmill.sources import pageprops
from kgmill.plans import runs
from kgmill.streaming import batch as feed_batch
from kgmill.streaming import feed, live
from kgmill.sources import dump
from kgmill.session import reliable_checkpoint, scratch_path
from kgmill.sources.mappings import latest_definitions
from kgmill.tables import read_table

RUN_TS = _dt.datetime(2025, 2, 1, 0, 0, 0)


def _t(spark: SparkSession, folder: str, *names: str):
    return [read_table(spark, folder, n) for n in names]


# Pages and page facts

def read_page_dump(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    return dump.read_page_dump(rev)


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws = _t(spark, folder, "page_revisions", "wiki_sites")
    return pages.filter_pages(rev, ws)


def page_labels(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws = _t(spark, folder, "page_revisions", "wiki_sites")
    return pages.page_labels(rev, ws)


def page_identity(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws = _t(spark, folder, "page_revisions", "wiki_sites")
    return pages.page_identity(rev, ws)


def page_length(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws = _t(spark, folder, "page_revisions", "wiki_sites")
    return pages.page_length(rev, ws)


def article_links(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws = _t(spark, folder, "page_revisions", "wiki_sites")
    return pages.article_links(rev, ws)


def revision_meta(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws = _t(spark, folder, "page_revisions", "wiki_sites")
    return pages.revision_meta(rev, ws, RUN_TS)


def contributors(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws = _t(spark, folder, "page_revisions", "wiki_sites")
    return pages.contributors(rev, ws)


def file_info(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws = _t(spark, folder, "page_revisions", "wiki_sites")
    return pages.file_info(rev, ws)


def template_parameters(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    return pages.template_parameters(rev)


def section_table(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    return pages.section_table(rev)


def cell_table(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    return cells.cell_table(rev)


def category_mentions(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return mentions.category_mentions(rev, ws, ns)


def link_values(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return mentions.link_values(rev, ws, ns)


def write_page_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks and pages written for each wiki."""
    (rev,) = _t(spark, folder, "page_revisions")
    return dump.write_export_files(dump.current_revisions(rev), scratch_path(spark, "page-dump"))


def write_page_tables(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    path = scratch_path(spark, "page-tables")
    pages.write_revision_tables(rev, path)
    pages.write_page_tables_page(rev).write.parquet(f"{path}/page")
    return spark.read.parquet(f"{path}/page")


def resolve_titles(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return titles.resolve_titles(rev, ws, ns)


def redirects(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return titles.redirects(rev, ws, ns)


# Links

def link_table(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    return links.link_table(dump.current_revisions(rev))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return links.page_links(rev, ws, ns)


def anchor_texts(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return links.anchor_texts(rev, ws, ns)


def external_links(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws = _t(spark, folder, "page_revisions", "wiki_sites")
    return links.external_links(rev, ws)


def language_links(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws = _t(spark, folder, "page_revisions", "wiki_sites")
    return links.language_links(rev, ws)


def article_categories(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return links.article_categories(rev, ws, ns)


def category_graph(spark: SparkSession, folder: str) -> DataFrame:
    rev, ns = _t(spark, folder, "page_revisions", "ns_names")
    return links.category_graph(rev, ns)


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return links.out_degree(rev, ws, ns)


def link_counts(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return links.link_counts(rev, ws, ns)


# Statement files

def read_quads(spark: SparkSession, folder: str) -> DataFrame:
    from kgmill.sources.statements import quad_rejects
    from kgmill.sources.statements import read_quads as parse

    (lines,) = _t(spark, folder, "statement_lines")
    quad_rejects(lines).write.parquet(scratch_path(spark, "rejected-lines"))
    return parse(lines)


def count_types(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "statement_lines")
    return statements.count_types(lines)


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "statement_lines")
    return statements.dataset_profile(lines)


def dedup_quads(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "statement_lines")
    return statements.dedup_quads(lines)


def sort_quads(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "statement_lines")
    return statements.sort_quads(lines)


def iri_uri_links(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "statement_lines")
    return statements.iri_uri_links(lines)


def repair_literals(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "statement_lines")
    return statements.repair_literals(lines)


def write_rdf_lines(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "statement_lines")
    statements.write_line_files(lines, scratch_path(spark, "statement-files"))
    return statements.write_rdf_lines(lines)


def transitive_redirects(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "statement_lines")
    return statements.transitive_redirects(lines)


def rewrite_objects(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "statement_lines")
    return statements.rewrite_objects(lines)


def rewrite_subjects(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "statement_lines")
    return statements.rewrite_subjects(lines)


def canonicalize_iris(spark: SparkSession, folder: str) -> DataFrame:
    lines, ws = _t(spark, folder, "statement_lines", "wiki_sites")
    return statements.canonicalize_iris(lines, ws)


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    lines, ws = _t(spark, folder, "statement_lines", "wiki_sites")
    return statements.reciprocal_links(lines, ws)


# Entity documents

def read_entities(spark: SparkSession, folder: str) -> DataFrame:
    from kgmill.sources.entities import read_entities as decode

    (docs,) = _t(spark, folder, "entity_docs")
    return decode(docs)


def entity_terms(spark: SparkSession, folder: str) -> DataFrame:
    docs, ws = _t(spark, folder, "entity_docs", "wiki_sites")
    return entities.entity_terms(docs, ws)


def entity_same_as(spark: SparkSession, folder: str) -> DataFrame:
    docs, ws = _t(spark, folder, "entity_docs", "wiki_sites")
    return entities.entity_same_as(docs, ws)


def sitelink_pairs(spark: SparkSession, folder: str) -> DataFrame:
    docs, ws = _t(spark, folder, "entity_docs", "wiki_sites")
    return entities.sitelink_pairs(docs, ws)


def duplicate_claims(spark: SparkSession, folder: str) -> DataFrame:
    (docs,) = _t(spark, folder, "entity_docs")
    return entities.duplicate_claims(docs)


def entity_claims(spark: SparkSession, folder: str) -> DataFrame:
    (docs,) = _t(spark, folder, "entity_docs")
    return entities.entity_claims(docs)


def reify_claims(spark: SparkSession, folder: str) -> DataFrame:
    (docs,) = _t(spark, folder, "entity_docs")
    return entities.reify_claims(docs)


def claim_references(spark: SparkSession, folder: str) -> DataFrame:
    (docs,) = _t(spark, folder, "entity_docs")
    return entities.claim_references(docs)


def entity_properties(spark: SparkSession, folder: str) -> DataFrame:
    (docs,) = _t(spark, folder, "entity_docs")
    return entities.entity_properties(docs)


def map_claims(spark: SparkSession, folder: str) -> DataFrame:
    docs, rules, defs = _t(spark, folder, "entity_docs", "claim_rules", "definition_pages")
    return claim_mapping.map_claims(docs, rules, defs)


# Ontology, page properties and typed values

def read_ontology_classes(spark: SparkSession, folder: str) -> DataFrame:
    (defs,) = _t(spark, folder, "definition_pages")
    return ontology_source.read_ontology_classes(defs)


def read_ontology_properties(spark: SparkSession, folder: str) -> DataFrame:
    (defs,) = _t(spark, folder, "definition_pages")
    return ontology_source.read_ontology_properties(defs)


def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    lines, defs = _t(spark, folder, "statement_lines", "definition_pages")
    return ontology.infer_types(lines, defs)


def read_disambiguation_ids(spark: SparkSession, folder: str) -> DataFrame:
    (props,) = _t(spark, folder, "pageprops_dump")
    return pageprops.read_disambiguation_ids(props)


def normalize_numbers(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    return values.normalize_numbers(rev)


def normalize_durations(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    return values.normalize_durations(rev)


def authority_ids(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    return values.authority_ids(rev)


def pronoun_vote(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    return values.pronoun_vote(rev)


# Edit feed

STALE_NOW = _dt.datetime(2025, 2, 10, 0, 0, 0)


def read_change_stream(spark: SparkSession, folder: str) -> DataFrame:
    return feed.run_to_table(feed.change_records(feed.feed_stream(spark, folder)), spark, "change-stream")


def dedup_changes(spark: SparkSession, folder: str) -> DataFrame:
    return feed.run_to_table(feed.dedup_changes(feed.feed_stream(spark, folder)), spark, "dedup-changes")


def live_page_state(spark: SparkSession, folder: str) -> DataFrame:
    changes = feed.run_to_table(feed.page_state_changes(feed.feed_stream(spark, folder)), spark, "page-state")
    return feed.latest_page_state(changes)


def stale_pages(spark: SparkSession, folder: str) -> DataFrame:
    return feed_batch.stale_pages(live_page_state(spark, folder), STALE_NOW)


def _follow(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    ws, ns = _t(spark, folder, "wiki_sites", "ns_names")
    return live.follow_feed(spark, feed.feed_stream(spark, folder), ws, ns)


def incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every statement that an edit of the feed adds, removes, clears or enters again."""
    return _follow(spark, folder)[0]


def apply_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """The statements and subjects that deletions of pages take back."""
    return _follow(spark, folder)[0].filter("cause = 'delete'")


def clean_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The changes of pages written afresh after five plain updates."""
    return _follow(spark, folder)[0].filter("cause = 'refresh'")


def export_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """All statements that hold after the last edit of the feed."""
    return live.snapshot(spark, _follow(spark, folder)[1])


def publish_changesets(spark: SparkSession, folder: str) -> DataFrame:
    """Lines in the changeset files of every hour of the feed."""
    return live.publish_changesets(_follow(spark, folder)[0], scratch_path(spark, "changesets"))


def read_revisions(spark: SparkSession, folder: str) -> DataFrame:
    (changes,) = _t(spark, folder, "edit_feed")
    return feed_batch.read_revisions(changes)


def debounce_changes(spark: SparkSession, folder: str) -> DataFrame:
    (changes,) = _t(spark, folder, "edit_feed")
    return feed_batch.debounce_changes(changes)


def update_rates(spark: SparkSession, folder: str) -> DataFrame:
    (changes,) = _t(spark, folder, "edit_feed")
    return feed_batch.update_rates(changes)


# Template calls

def template_table(spark: SparkSession, folder: str) -> DataFrame:
    rev, ns = _t(spark, folder, "page_revisions", "ns_names")
    return templates.template_table(rev, ns)


def template_usage(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return templates.template_usage(rev, ws, ns)


def template_stats(spark: SparkSession, folder: str) -> DataFrame:
    rev, ns = _t(spark, folder, "page_revisions", "ns_names")
    return templates.template_stats(rev, ns)


def infer_value_types(spark: SparkSession, folder: str) -> DataFrame:
    rev, ns, units = _t(spark, folder, "page_revisions", "ns_names", "unit_defs")
    return templates.infer_value_types(rev, ns, units)


def infobox_properties(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns, units = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names", "unit_defs")
    return templates.infobox_properties(rev, ws, ns, units)


def property_definitions(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return templates.property_definitions(rev, ws, ns)


def citations(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return templates.citations(rev, ws, ns)


# Facts from templates and typed values

def page_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return facts.page_coordinates(rev, ws, ns)


def person_data(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return facts.person_data(rev, ws, ns)


def homepages(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return facts.homepages(rev, ws, ns)


def topical_concepts(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return facts.topical_concepts(rev, ws, ns)


def gallery_items(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return facts.gallery_items(rev, ws, ns)


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    return values.normalize_dates(rev)


def normalize_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    return values.normalize_coordinates(rev)


def normalize_quantities(spark: SparkSession, folder: str) -> DataFrame:
    rev, units = _t(spark, folder, "page_revisions", "unit_defs")
    return values.normalize_quantities(rev, units)


# Checks, set operations and serialisations of statements

def check_type_consistency(spark: SparkSession, folder: str) -> DataFrame:
    lines, defs = _t(spark, folder, "statement_lines", "definition_pages")
    return quadsets.check_type_consistency(lines, defs)


def subtract_quads(spark: SparkSession, folder: str) -> DataFrame:
    lines, defs = _t(spark, folder, "statement_lines", "definition_pages")
    return quadsets.subtract_quads(lines, defs)


def write_trix(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "statement_lines")
    return quadsets.write_trix(lines)


def write_rdf_json(spark: SparkSession, folder: str) -> DataFrame:
    (lines,) = _t(spark, folder, "statement_lines")
    return quadsets.write_rdf_json(lines)


def recode_dataset(spark: SparkSession, folder: str) -> DataFrame:
    lines, ws = _t(spark, folder, "statement_lines", "wiki_sites")
    return quadsets.recode_dataset(lines, ws)


def diff_quads(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return revisions.diff_quads(rev, ws, ns)


# Abstracts and disambiguations

def long_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws = _t(spark, folder, "page_revisions", "wiki_sites")
    return abstracts.long_abstracts(rev, ws)


def short_abstracts(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws = _t(spark, folder, "page_revisions", "wiki_sites")
    return abstracts.short_abstracts(rev, ws)


def disambiguation_links(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return facts.disambiguation_links(rev, ws, ns)


# Mapping rules and mapping-based extraction

def read_mapping_rules(spark: SparkSession, folder: str) -> DataFrame:
    from kgmill.sources.mappings import read_mapping_rules as read_rules

    (defs,) = _t(spark, folder, "definition_pages")
    return read_rules(defs)


def map_templates(spark: SparkSession, folder: str) -> DataFrame:
    rev, defs, ws, ns = _t(spark, folder, "page_revisions", "definition_pages", "wiki_sites", "ns_names")
    return mappings.map_templates(rev, defs, ws, ns)


def map_properties(spark: SparkSession, folder: str) -> DataFrame:
    rev, defs, ws, ns, units = _t(spark, folder, "page_revisions", "definition_pages", "wiki_sites", "ns_names", "unit_defs")
    return mappings.map_properties(rev, defs, ws, ns, units)


def map_conditional(spark: SparkSession, folder: str) -> DataFrame:
    rev, defs, ws, ns = _t(spark, folder, "page_revisions", "definition_pages", "wiki_sites", "ns_names")
    inst = mappings.mapped_instances(rev, defs, ws, ns)
    return inst.filter(inst["case_no"].isNotNull()).select("wiki", "page_id", "no", "template", "case_no", "class", "subject")


def map_constants(spark: SparkSession, folder: str) -> DataFrame:
    rev, defs, ws, ns = _t(spark, folder, "page_revisions", "definition_pages", "wiki_sites", "ns_names")
    return mappings.map_constants(rev, defs, ws, ns)


def map_date_intervals(spark: SparkSession, folder: str) -> DataFrame:
    rev, defs, ws, ns = _t(spark, folder, "page_revisions", "definition_pages", "wiki_sites", "ns_names")
    return mappings.map_date_intervals(rev, defs, ws, ns)


def map_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    rev, defs, ws, ns = _t(spark, folder, "page_revisions", "definition_pages", "wiki_sites", "ns_names")
    return mappings.map_coordinates(rev, defs, ws, ns)


def map_sums(spark: SparkSession, folder: str) -> DataFrame:
    rev, defs, ws, ns = _t(spark, folder, "page_revisions", "definition_pages", "wiki_sites", "ns_names")
    return mappings.map_sums(rev, defs, ws, ns)


def _later(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Pages of both exports, and the definitions as last edited."""
    rev, late, defs, edits = _t(spark, folder, "page_revisions", "late_pages", "definition_pages", "definition_edits")
    return rev.unionByName(late), reliable_checkpoint(latest_definitions(defs, edits))


def map_combined_dates(spark: SparkSession, folder: str) -> DataFrame:
    ws, ns = _t(spark, folder, "wiki_sites", "ns_names")
    return node_mappings.map_combined_dates(*_later(spark, folder), ws, ns)


def map_intermediate_nodes(spark: SparkSession, folder: str) -> DataFrame:
    ws, ns, units = _t(spark, folder, "wiki_sites", "ns_names", "unit_defs")
    return node_mappings.map_intermediate_nodes(*_later(spark, folder), ws, ns, units)


def map_specific_units(spark: SparkSession, folder: str) -> DataFrame:
    ws, ns, units = _t(spark, folder, "wiki_sites", "ns_names", "unit_defs")
    return node_mappings.map_specific_units(*_later(spark, folder), ws, ns, units)


def population_facts(spark: SparkSession, folder: str) -> DataFrame:
    rev, late, ws = _t(spark, folder, "page_revisions", "late_pages", "wiki_sites")
    return node_mappings.population_facts(rev.unionByName(late), ws)


def pages_hit_by_rule_change(spark: SparkSession, folder: str) -> DataFrame:
    rev, late, defs, edits, ns = _t(spark, folder, "page_revisions", "late_pages", "definition_pages", "definition_edits", "ns_names")
    return node_mappings.pages_hit_by_rule_change(rev.unionByName(late), defs, edits, ns)


def mapping_refresh(spark: SparkSession, folder: str) -> DataFrame:
    rev, late, defs, edits, ws, ns, units = _t(
        spark, folder, "page_revisions", "late_pages", "definition_pages", "definition_edits", "wiki_sites", "ns_names", "unit_defs")
    return node_mappings.mapping_refresh(rev.unionByName(late), defs, edits, ws, ns, units)


def mint_node_iris(spark: SparkSession, folder: str) -> DataFrame:
    rev, defs, ws, ns = _t(spark, folder, "page_revisions", "definition_pages", "wiki_sites", "ns_names")
    inst = mappings.mapped_instances(rev, defs, ws, ns)
    return inst.filter(inst["subject"].contains("__")).select("wiki", "page_id", "no", "template", "class", "subject")


# Whole runs

def batch_extraction(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns, defs, units = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names", "definition_pages", "unit_defs")
    return runs.batch_extraction(spark, rev, ws, ns, defs, units)


def write_datasets(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    path = scratch_path(spark, "datasets")
    chosen = runs.as_statements(pages.page_labels(rev, ws)).unionByName(
        runs.as_statements(links.page_links(rev, ws, ns), "page_links", value="object"))
    runs.write_datasets(chosen, path, datasets=("labels", "page_links"), formats=("nt", "json"))
    return runs.written_summary(spark, path, ("nt", "json"))


def extraction_report(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names")
    return runs.extraction_report(rev, ws, ns)


def statement_post_processing(spark: SparkSession, folder: str) -> DataFrame:
    lines, defs, ws = _t(spark, folder, "statement_lines", "definition_pages", "wiki_sites")
    return runs.statement_post_processing(spark, lines, defs, ws)


def entity_extraction(spark: SparkSession, folder: str) -> DataFrame:
    docs, ws, rules, defs = _t(spark, folder, "entity_docs", "wiki_sites", "claim_rules", "definition_pages")
    return runs.entity_extraction(spark, docs, ws, rules, defs)


# Links to other graphs, template aliases and mapping coverage

def link_by_page_id(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, props = _t(spark, folder, "page_revisions", "wiki_sites", "pageprops_dump")
    return linking.link_by_page_id(rev, ws, props)


def collection_links(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, props = _t(spark, folder, "page_revisions", "wiki_sites", "pageprops_dump")
    return linking.collection_links(rev, ws, props)


def resolve_template_aliases(spark: SparkSession, folder: str) -> DataFrame:
    rev, ns = _t(spark, folder, "page_revisions", "ns_names")
    return templates.resolve_template_aliases(rev, ns)


def mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    rev, defs, ns = _t(spark, folder, "page_revisions", "definition_pages", "ns_names")
    return mappings.mapping_coverage(rev, defs, ns)


def run_extractors(spark: SparkSession, folder: str) -> DataFrame:
    rev, ws, ns, defs, units = _t(spark, folder, "page_revisions", "wiki_sites", "ns_names", "definition_pages", "unit_defs")
    return runs.run_extractors(rev, ws, ns, defs, units)


def inline_templates(spark: SparkSession, folder: str) -> DataFrame:
    rev, ns = _t(spark, folder, "page_revisions", "ns_names")
    return templates.argument_values(rev, ns).select("wiki", "page_id", "template", "line", "key", "raw", "inlined")


def split_values(spark: SparkSession, folder: str) -> DataFrame:
    rev, ns = _t(spark, folder, "page_revisions", "ns_names")
    vals = templates.argument_values(rev, ns)
    return vals.select("wiki", "page_id", "template", "line", "key", "inlined", vals["parts"].alias("parts"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    rev, ns = _t(spark, folder, "page_revisions", "ns_names")
    return templates.argument_values(rev, ns).select("wiki", "page_id", "template", "line", "key", "raw", "text")


def apply_iri_policy(spark: SparkSession, folder: str) -> DataFrame:
    from kgmill.sources.statements import accepted_quads

    (lines,) = _t(spark, folder, "statement_lines")
    return runs.iri_policy(accepted_quads(lines))


def transform_quads(spark: SparkSession, folder: str) -> DataFrame:
    from kgmill.sources.statements import read_quads as parse

    (lines,) = _t(spark, folder, "statement_lines")
    return runs.transform_quads(parse(lines).filter("NOT rejected"), runs.uri_statements)


def attach_context(spark: SparkSession, folder: str) -> DataFrame:
    (rev,) = _t(spark, folder, "page_revisions")
    found = links.link_table(dump.current_revisions(rev).filter("ns = 0")).select("wiki", "page_id", "line", "idx", "kind", "target_raw")
    return pages.attach_context(found, pages.section_table(rev))


def propagate_classes(spark: SparkSession, folder: str) -> DataFrame:
    from kgmill.sources.mappings import read_mapping_rules

    (defs,) = _t(spark, folder, "definition_pages")
    used = read_mapping_rules(defs).filter("kind = 'template'").select("class")
    return ontology.propagate_mapped_classes(defs, used)
