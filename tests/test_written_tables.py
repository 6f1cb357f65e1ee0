"""Tables and files that jobs write, read back."""

import os

from kgmill.operators.pages import write_revision_tables
from kgmill.operators.statements import write_line_files
from kgmill.plans import jobs


def test_revisions_and_texts_are_written_once(spark, tmp_path):
    rows = [("en", 1, 10, "a"), ("en", 1, 10, "a"), ("en", 1, 11, "b"), ("de", 1, 10, "a"), ("de", 2, 12, None)]
    revisions = spark.createDataFrame(rows, "wiki string, page_id long, revision_id long, text string").selectExpr("*", "timestamp'2020-01-01' AS ts")
    write_revision_tables(revisions, str(tmp_path / "tables"))
    revision, text = (spark.read.parquet(str(tmp_path / "tables" / name)) for name in ("revision", "text"))
    assert revision.count() == 4
    assert sorted(r["text"] for r in revision.join(text, "text_id").collect()) == ["a", "a", "b"]


def test_statement_files_hold_each_accepted_line(spark, tmp_path):
    rows = [(1, "x.nt", '<http://a/1> <http://a/p> "v" .'), (2, "y.nt", "<http://a/2> <http://a/p> <http://a/3> ."), (3, "y.nt", "broken")]
    write_line_files(spark.createDataFrame(rows, "line_id long, file string, line string"), str(tmp_path / "files"))
    assert (tmp_path / "files" / "_SUCCESS").exists()
    got = {(r["dataset"], r["value"]) for r in spark.read.text(str(tmp_path / "files")).collect()}
    assert got == {(f, line) for _, f, line in rows[:2]}


def test_jobs_return_their_rows_after_writing(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for job in (jobs.write_page_tables, jobs.write_rdf_lines, jobs.read_quads):
        assert job(spark, folder).count() > 0
