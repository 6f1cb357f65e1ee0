"""Statements from entity documents: terms, site links, claims and their reification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgmill.functions.dims import wiki_dim
from kgmill.functions.iri import title_iri
from kgmill.functions.statements import RDF_TYPE, XSD
from kgmill.sources.entities import ENTITY_BASE, claims, parsed_entities, read_entities

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
SKOS_ALT = "http://www.w3.org/2004/02/skos/core#altLabel"
SCHEMA_DESCRIPTION = "http://schema.org/description"
PROPERTY_BASE = "http://kg.example/property/"
STATEMENT_BASE = ENTITY_BASE + "statement/"


def entity_terms(docs: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """Labels, descriptions and aliases of items, one row per value, language-tagged.

    ``known`` tells whether the language is the code of a configured wiki.
    """
    ents = read_entities(docs).filter(F.col("ns") == 0)
    codes = wiki_dim(wiki_sites).select(F.col("iso_code").alias("_code")).distinct().withColumn("_known", F.lit(True))
    labels = ents.select("id", F.lit("label").alias("kind"), F.explode("labels").alias("language", "value"))
    descs = ents.select("id", F.lit("description").alias("kind"), F.explode("descriptions").alias("language", "value"))
    aliases = ents.select("id", F.explode("aliases").alias("language", "values")).select(
        "id", F.lit("alias").alias("kind"), "language", F.explode("values").alias("value")
    )
    terms = labels.unionByName(descs).unionByName(aliases)
    return terms.join(codes, F.col("language") == F.col("_code"), "left").select(
        "id", F.concat(F.lit(ENTITY_BASE), "id").alias("subject"), "kind", "language", "value",
        F.coalesce("_known", F.lit(False)).alias("known"),
    ).dropDuplicates(["id", "kind", "language", "value"])


def _site_pages(docs: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    ents = read_entities(docs).filter(F.col("ns") == 0)
    links = ents.select("id", F.explode("sitelinks").alias("site", "title"))
    wikis = wiki_dim(wiki_sites).select("wiki", "resource_prefix", F.concat("wiki", F.lit("wiki")).alias("site"))
    return links.join(wikis, "site").select("id", "wiki", title_iri("resource_prefix", "title").alias("page"))


def entity_same_as(docs: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """Each item linked to its page on every configured wiki."""
    return _site_pages(docs, wiki_sites)


def sitelink_pairs(docs: DataFrame, wiki_sites: DataFrame) -> DataFrame:
    """``owl:sameAs`` for every ordered pair of distinct pages of one item.

    A self-join on the item id. An item has at most one page per wiki, so an
    item yields at most (wikis)² pairs whatever the corpus size.
    """
    pages = _site_pages(docs, wiki_sites)
    other = pages.select(F.col("id").alias("_id"), F.col("page").alias("object"))
    return pages.join(other, (F.col("id") == F.col("_id")) & (F.col("page") != F.col("object"))).select(
        "id", F.col("page").alias("subject"), "object"
    ).dropDuplicates(["subject", "object"])


def value_key(value: Column) -> Column:
    """Canonical JSON of a claim value: sorted members, no spaces."""
    return F.to_json(value)


def duplicate_claims(docs: DataFrame) -> DataFrame:
    """Claims repeating a property and value on one item, with a five-character split suffix.

    Repeats are counted with a map-side-combined aggregate and matched back
    with a semi-join, so a value repeated very often never buffers in one task.
    """
    c = claims(docs).filter((F.col("snaktype") == "value") & F.col("value").isNotNull()).select(
        "id", "property", "claim_id", value_key(F.col("value")).alias("vkey")
    )
    repeated = c.groupBy("id", "property", "vkey").agg(F.count("*").alias("n")).filter(F.col("n") >= 2)
    return c.join(repeated, ["id", "property", "vkey"], "left_semi").select(
        "id", "property", "claim_id",
        F.substring(F.substring_index("claim_id", "$", -1), 1, 5).alias("suffix"),
    )


def typed_value(value_type: Column, value: Column) -> tuple[Column, Column]:
    """Lexical value and datatype of a claim value (null datatype: an IRI)."""
    text = F.try_variant_get(value, "$", "string")
    item = F.try_variant_get(value, "$.id", "string")
    time = F.regexp_extract(F.try_variant_get(value, "$.time", "string"), "^[+]?(-?\\d+)-(\\d\\d)-(\\d\\d)", 0)
    date = F.regexp_replace(F.regexp_replace(F.regexp_replace(time, "^\\+", ""), "-00-", "-01-"), "-00$", "-01")
    amount = F.regexp_replace(F.try_variant_get(value, "$.amount", "string"), "^\\+", "")
    lat = F.try_variant_get(value, "$.latitude", "double")
    lon = F.try_variant_get(value, "$.longitude", "double")
    mono = F.try_variant_get(value, "$.text", "string")
    lexical = (
        F.when(value_type == "wikibase-entityid", F.concat(F.lit(ENTITY_BASE), item))
        .when(value_type == "string", text)
        .when(value_type == "time", date)
        .when(value_type == "quantity", amount)
        .when(value_type == "globecoordinate", F.concat_ws(" ", lat.cast("string"), lon.cast("string")))
        .when(value_type == "monolingualtext", mono)
        .otherwise(F.to_json(value))
    )
    datatype = (
        F.when(value_type == "wikibase-entityid", F.lit(None).cast("string"))
        .when((value_type == "string") & text.rlike("^(https?|ftp)://"), F.lit(None).cast("string"))
        .when(value_type == "time", F.lit(XSD + "date"))
        .when(value_type == "quantity", F.lit(XSD + "float"))
        .otherwise(F.lit(XSD + "string"))
    )
    return lexical, datatype


def claim_facts(docs: DataFrame) -> DataFrame:
    """Valued claims with their typed value, statement IRI, qualifiers and references."""
    c = claims(docs).filter((F.col("snaktype") == "value") & F.col("value").isNotNull())
    lexical, datatype = typed_value(F.col("value_type"), F.col("value"))
    subject = F.concat(F.lit(ENTITY_BASE), "id")
    typed = c.select(
        "*", subject.alias("subject"), F.concat(F.lit(PROPERTY_BASE), "property").alias("predicate"),
        lexical.alias("lexical"), datatype.alias("datatype"),
    ).filter(F.col("lexical").isNotNull() & (F.length("lexical") > 0))
    return typed.withColumn(
        "statement", statement_iri(F.col("subject"), F.col("property"), F.col("value_type"), F.col("value"), F.col("lexical"))
    )


def entity_claims(docs: DataFrame) -> DataFrame:
    """One typed fact per claim that has a value, whatever its rank."""
    return claim_facts(docs).select(
        "id", "subject", "predicate", F.col("lexical").alias("value"), "datatype", "claim_id", "rank", "property",
    )


def statement_iri(subject: Column, property_: Column, value_type: Column, value: Column, lexical: Column) -> Column:
    """``{subject}_{property}_{item id}`` for item values, else ``…_V`` plus five MD5 digits of the value."""
    item = F.try_variant_get(value, "$.id", "string")
    tail = F.when(value_type == "wikibase-entityid", item).otherwise(
        F.concat(F.lit("V"), F.substring(F.md5(F.coalesce(lexical, F.lit(""))), 1, 5))
    )
    return F.concat(subject, F.lit("_"), property_, F.lit("_"), tail)


def _snak_rows(df: DataFrame, snaks_col: str) -> DataFrame:
    rows = df.select("id", "claim_id", "statement", F.explode(snaks_col).alias("sprop", "snaks")).select(
        "id", "claim_id", "statement", "sprop", F.explode("snaks").alias("s")
    ).filter(F.col("s.snaktype") == "value")
    lex, dt = typed_value(F.col("s.datavalue.type"), F.col("s.datavalue.value"))
    return rows.select(
        "id", "claim_id", F.col("statement").alias("subject"),
        F.concat(F.lit(PROPERTY_BASE), "sprop").alias("predicate"), lex.alias("value"), dt.alias("datatype"),
    )


def reify_claims(docs: DataFrame) -> DataFrame:
    """Four reification statements per claim (type, subject, predicate, object) plus qualifiers."""
    facts = claim_facts(docs)
    none = F.lit(None).cast("string")
    four = facts.select(
        "id", "claim_id", F.col("statement").alias("subject"),
        F.inline(F.array(
            F.struct(F.lit(RDF_TYPE).alias("predicate"), F.lit(RDF + "Statement").alias("value"), none.alias("datatype")),
            F.struct(F.lit(RDF + "subject").alias("predicate"), F.col("subject").alias("value"), none.alias("datatype")),
            F.struct(F.lit(RDF + "predicate").alias("predicate"), F.col("predicate").alias("value"), none.alias("datatype")),
            F.struct(F.lit(RDF + "object").alias("predicate"), F.col("lexical").alias("value"), F.col("datatype").alias("datatype")),
        )),
    )
    return four.unionByName(_snak_rows(facts, "qualifiers"))


def claim_references(docs: DataFrame) -> DataFrame:
    """One statement per value in a claim's references, about the claim's statement IRI."""
    refs = claim_facts(docs).select("id", "claim_id", "statement", F.explode("references").alias("r")).select(
        "id", "claim_id", "statement", F.col("r.snaks").alias("snaks")
    )
    return _snak_rows(refs, "snaks")


def entity_properties(docs: DataFrame) -> DataFrame:
    """Labels, descriptions, aliases and claims of property documents under the property IRI."""
    props = read_entities(docs).filter(F.col("ns") == 120)
    subject = F.concat(F.lit(ENTITY_BASE), "id")
    labels = props.select("id", subject.alias("subject"), F.lit(RDFS + "label").alias("predicate"),
                          F.explode("labels").alias("language", "value"))
    descs = props.select("id", subject.alias("subject"), F.lit(SCHEMA_DESCRIPTION).alias("predicate"),
                         F.explode("descriptions").alias("language", "value"))
    aliases = props.select("id", subject.alias("subject"), F.explode("aliases").alias("language", "vs")).select(
        "id", "subject", F.lit(SKOS_ALT).alias("predicate"), "language", F.explode("vs").alias("value")
    )
    terms = labels.unionByName(descs).unionByName(aliases).withColumn(
        "datatype", F.lit("http://www.w3.org/1999/02/22-rdf-syntax-ns#langString")
    )
    c = claims(docs).filter((F.col("ns") == 120) & (F.col("snaktype") == "value"))
    lex, dt = typed_value(F.col("value_type"), F.col("value"))
    facts = c.select("id", subject.alias("subject"), F.concat(F.lit(PROPERTY_BASE), "property").alias("predicate"),
                     lex.alias("value"), F.lit(None).cast("string").alias("language"), dt.alias("datatype"))
    kinds = parsed_entities(docs).filter(F.col("ns") == 120).select(
        F.col("doc.id").alias("id"), subject.alias("subject"), F.lit(RDF_TYPE).alias("predicate"),
        F.lit(RDF + "Property").alias("value"), F.lit(None).cast("string").alias("language"),
        F.lit(None).cast("string").alias("datatype"),
    )
    return terms.unionByName(facts).unionByName(kinds)
