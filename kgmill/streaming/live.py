"""The live graph: statements of every page, kept up to date from the edit feed.

Every edit is extracted again and compared with what is stored for its page. The stored statements
are Spark's keyed streaming state, so an update touches only the buckets of pages that changed, a
restart goes on after the last finished micro-batch, and a lost executor costs no state. What changes
goes to a table of changes, each exactly once; changesets for subscribers are made from it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from kgmill.functions.dims import wiki_dim
from kgmill.functions.iri import title_iri
from kgmill.functions.statements import RDF_LANGSTRING, RDFS_LABEL
from kgmill.operators.links import DCT_SUBJECT, article_categories_of, page_links_of
from kgmill.operators.statements import render_ntriples
from kgmill.session import scratch_path
from kgmill.sources.dump import parse_page_xml
from kgmill.streaming.feed import run_to_table

#: Main, Template and Category pages.
LIVE_NAMESPACES = (0, 10, 14)
#: After so many updates a page is written afresh, which repairs whatever a subscriber missed.
UPDATES_BEFORE_REFRESH = 5
#: What becomes of an extractor's statements: compared with the stored ones, left as stored, or taken back.
ACTIVE, KEEP, PURGE = "active", "keep", "purge"

#: Pages share their stored state and one call of the updater with the others of their bucket.
PAGE_BUCKETS = 8192

EDIT = ["wiki", "page_id", "received_us", "feed_seq", "event_us", "deleted", "extractor", "line"]
STATE = "pages array<struct<wiki: string, page_id: string, event_us: long, deleted: boolean, updates: int, statements: array<string>>>"
CHANGES = "wiki string, page_id long, feed_seq long, received_us long, cause string, action string, extractor string, line string"


def page_statements(pages: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame) -> DataFrame:
    """Labels, page links and categories of ``pages`` as ``wiki, page_id, extractor, line`` (N-Triples).

    Each page is read by itself, so ``pages`` may be a stream, and ``page_id`` any value that tells
    its rows apart. A statement can occur more than once.
    """
    none = F.lit(None).cast("string")
    name = F.when(F.col("ns") == 0, F.col("title")).otherwise(F.col("title").substr(F.instr("title", ":") + 1, F.lit(1 << 30)))
    labels = pages.join(wiki_dim(wiki_sites), "wiki").select(
        "wiki", "page_id", F.lit("labels").alias("extractor"), title_iri("resource_prefix", "title").alias("subject"),
        F.lit(RDFS_LABEL).alias("predicate"), name.alias("value"), F.lit(RDF_LANGSTRING).alias("datatype"), F.col("iso_code").alias("language"))
    links = page_links_of(pages, wiki_sites, ns_names).select(
        "wiki", "page_id", F.lit("page_links").alias("extractor"), "subject", "predicate", F.col("object").alias("value"),
        none.alias("datatype"), none.alias("language"))
    categories = article_categories_of(pages.filter("ns = 0"), wiki_sites, ns_names).select(
        "wiki", "page_id", F.lit("article_categories").alias("extractor"), title_iri("resource_prefix", "title").alias("subject"),
        F.lit(DCT_SUBJECT).alias("predicate"), F.col("object").alias("value"), none.alias("datatype"), none.alias("language"))
    return render_ntriples(labels.unionByName(links).unionByName(categories)).select("wiki", "page_id", "extractor", "line")


def _apply_edit(held: set, new: set, deleted: bool, updates: int | None):
    """The page's next update count, why it changes, and the changes as ``(action, (extractor, line))``.

    ``updates`` is None for a page that is not stored. Cleared lines are subjects.
    """
    removed, added = held - new, new - held
    changes = [("removed", s) for s in removed] + [("added", s) for s in added]
    if updates is None:
        return 0, "insert", changes
    refresh = updates >= UPDATES_BEFORE_REFRESH
    if deleted or refresh:
        changes += [("cleared", ("", subject)) for subject in {line.split(" ", 1)[0] for _, line in held}]
        changes += [("reinserted", s) for s in held & new]
    return (0, "delete", changes) if deleted else (0, "refresh", changes) if refresh else (updates + 1, "update", changes)


def _update_page(stored: tuple | None, edits: list[tuple], status: Mapping[str, str]) -> tuple[tuple | None, list[tuple]]:
    """The page's next stored state and its changes, after its edits in order of arrival; those no newer than the last one applied are late."""
    event_us, gone, updates, statements = stored or (None, True, None, [])
    held = {tuple(s.split("\t", 1)) for s in statements}
    out, applied = [], False
    for (received_us, feed_seq, edited_us, deleted), rows in groupby(edits, key=lambda row: row[:4]):
        if event_us is not None and edited_us <= event_us:
            continue
        event_us, applied, found = edited_us, True, set()
        if not deleted:
            found = {row[4:] for row in rows if row[4] and status.get(row[4], ACTIVE) == ACTIVE}
            found |= {s for s in held if status.get(s[0], ACTIVE) == KEEP}
        if not (gone and deleted):
            updates, cause, changes = _apply_edit(held, found, deleted, None if gone else updates)
            out += [(feed_seq, received_us, cause, action, *s) for action, s in sorted(changes)]
        held, gone = found, deleted
    # Of a deleted page only the time stays, so that a late edit does not bring it back.
    return (event_us, gone, updates or 0, sorted("\t".join(s) for s in held)) if applied else stored, out


def _values(column: pd.Series) -> list:
    """Plain values; whole numbers stay whole beside missing ones."""
    values = column.tolist()
    return [int(v) if v == v else v for v in values] if column.dtype.kind == "f" else values


def _bucket_updater(status: Mapping[str, str]):
    def update(key, frames, state):
        """Apply the edits of a bucket's pages to their stored statements."""
        edits = defaultdict(list)
        for frame in frames:
            for wiki, page_id, *edit in zip(*(_values(frame[c]) for c in EDIT)):
                edits[wiki, page_id].append(tuple(edit))
        pages = {tuple(p[:2]): tuple(p[2:]) for p in state.get[0]} if state.exists else {}
        out = []
        for page, rows in edits.items():
            stored, changes = _update_page(pages.get(page), sorted(rows, key=lambda row: row[:2]), status)
            if stored:
                pages[page] = stored
            out += [(*page, *change) for change in changes]
        if pages:
            state.update(([(*page, *stored) for page, stored in pages.items()],))
        if out:
            yield pd.DataFrame(out, columns=[c.split()[0] for c in CHANGES.split(", ")])

    return update


def statement_changes(stream: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame, status: Mapping[str, str] | None = None,
                      buckets: int = PAGE_BUCKETS) -> DataFrame:
    """What every edit changes in the stored statements of its page, as a stream of ``CHANGES`` rows.

    ``cause`` is ``insert``, ``update``, ``refresh`` or ``delete``; ``action`` is ``added``,
    ``removed``, ``reinserted`` or ``cleared`` (of all statements about the subject ``line``). A
    refresh clears the page's subjects and enters its unchanged statements again; it follows
    ``UPDATES_BEFORE_REFRESH`` plain updates. Edits without readable text change nothing. ``status``
    says for each extractor whether its statements are compared (``active``, also if not given),
    left as they are (``keep``) or taken back at the page's next edit (``purge``).

    Pages are dealt over ``buckets``, since a call for each page costs far more than its edits. An
    update rewrites the state of the buckets it touches; a restart must keep their number.
    """
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp")).alias(f"{c}_us")
    edit = F.struct("page_id", "feed_seq", micros("received"), F.unix_micros("event_ts").alias("event_us"), "deleted")
    records = stream.select("wiki", edit.alias("page_id"), parse_page_xml(F.col("xml")).alias("page"))
    pages = records.filter(~F.col("page_id.deleted") & F.col("page.title").isNotNull() & F.col("page.ns").isin(*LIVE_NAMESPACES)).select(
        "wiki", "page_id", "page.ns", "page.title", F.coalesce(F.col("page.revision")[0]["text"], F.lit("")).alias("text"))
    heads = records.filter("page_id.deleted").select("wiki", "page_id").unionByName(pages.select("wiki", "page_id"))
    rows = page_statements(pages, wiki_sites, ns_names).unionByName(heads, allowMissingColumns=True)
    # As text, a missing page id does not turn the others of its bucket into fractions.
    dealt = rows.select("wiki", "page_id.*", "extractor", "line").withColumn("page_id", F.col("page_id").cast("string")).withColumn(
        "bucket", F.pmod(F.xxhash64("wiki", "page_id"), F.lit(buckets)))
    changes = dealt.groupBy("bucket").applyInPandasWithState(
        _bucket_updater(status or {}), CHANGES.replace("page_id long", "page_id string"), STATE, "append", GroupStateTimeout.NoTimeout)
    return changes.withColumn("page_id", F.col("page_id").cast("long"))


def follow_feed(
    spark: SparkSession, stream: DataFrame, wiki_sites: DataFrame, ns_names: DataFrame, path: str | None = None,
    status: Mapping[str, str] | None = None,
) -> tuple[DataFrame, str]:
    """Apply all edits that have landed; returns the table of changes and the folder of the progress and state.

    A second call with the same ``path`` goes on where the first one stopped.
    """
    path = path or scratch_path(spark, "live")
    changes = run_to_table(
        statement_changes(stream, wiki_sites, ns_names, status), spark, "live", path=f"{path}/changes", checkpoint=f"{path}/progress")
    return changes, f"{path}/progress"


def snapshot(spark: SparkSession, progress: str) -> DataFrame:
    """The current graph, read from the streaming state: ``wiki, page_id, extractor, line``."""
    state = spark.read.format("statestore").load(progress)
    statement = F.split("s", "\t", 2)
    pages = state.select(F.inline("value.groupState.pages"))
    return pages.select("wiki", F.col("page_id").cast("long").alias("page_id"), F.explode("statements").alias("s")).select(
        "wiki", "page_id", statement[0].alias("extractor"), statement[1].alias("line"))


def publish_changesets(changes: DataFrame, path: str) -> DataFrame:
    """Write changes as numbered changesets of each hour; returns the lines in each file set.

    Files lie in ``hour=…/changeset=…/action=…``, compressed. A page's first edit in an hour belongs
    to changeset 1, its second to changeset 2 and so on: no page is in one twice, no number is left
    out, and the same changes always give the same changesets, however the run was cut into
    batches. Actions without lines have no files.
    """
    keyed = changes.withColumn("hour", F.date_format(F.timestamp_micros("received_us"), "yyyy-MM-dd-HH"))
    edits = keyed.select("wiki", "page_id", "hour", "received_us", "feed_seq").distinct()
    order = Window.partitionBy("wiki", "page_id", "hour").orderBy("received_us", "feed_seq")
    numbered = keyed.join(edits.withColumn("changeset", F.row_number().over(order)), edits.columns)
    lines = numbered.select("hour", "changeset", "action", F.col("line").alias("value")).distinct()
    # Splits a large changeset over several files and joins small ones in a task.
    lines.hint("rebalance", "hour", "changeset", "action").write.partitionBy("hour", "changeset", "action").option("compression", "gzip").text(path)
    written = changes.sparkSession.read.schema("value string, hour string, changeset int, action string").text(path)
    return written.groupBy("hour", "changeset", "action").agg(F.count("*").alias("lines"))
