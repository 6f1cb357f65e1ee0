"""Table grids, implied links and export files, on made-up pages."""

import pytest
from pyspark.sql import functions as F

from kgmill.operators.cells import cell_table, table_cells
from kgmill.operators.mentions import category_mentions, link_values
from kgmill.sources.dump import current_revisions, read_export_files, write_export_files
from kgmill.tables import read_table
from tests.test_facts import tables

TABLE = """intro
{| class="wikitable"
|+ Caption
! Year !! colspan=2 | Club
|-
| rowspan="3" | 1990 || [[A|a]] || {{x|1||2}}
|-
| colspan="2" rowspan=2 | both
more
|-
|-
| 1991 || c
{| nested
| inner
|}
|}
| no cell"""


def test_spans_fill_the_grid():
    grid = {}
    for _, _, row, column, _, _, text in table_cells(TABLE):
        assert (row, column) not in grid
        grid[row, column] = text
    assert [[grid.get((r, c)) for c in (1, 2, 3, 4, 5)] for r in (1, 2, 3, 4)] == [
        ["Year", "Club", "Club", None, None], ["1990", "[[A|a]]", "{{x|1||2}}", None, None], ["1990", "both\nmore", "both\nmore", None, None],
        ["1990", "both\nmore", "both\nmore", "1991", "c\n{| nested\n| inner\n|}"]]


def test_cells_of_pages(spark):
    rev, _, _ = tables(spark, [("en", 1, 0, "A", TABLE), ("en", 2, 0, "B", "no table"), ("en", 3, 0, "C", "{| open\n| x"), ("en", 4, 0, "D", "{|\n|}")])
    found = cell_table(rev).collect()
    assert {r["page_id"] for r in found} == {1, 3} and len(found) == 15
    assert [(r["line"], r["text"]) for r in found if r["page_id"] == 3] == [(2, "x")]


def test_longest_titles_win_in_categories(spark):
    pages = [("en", i, 0, t, "x") for i, t in enumerate(["York", "New York", "New York City", "City Hall", "Art", "Hall"], 1)]
    pages += [("en", 20, 0, "Tower", "[[Category:Art in new york City Hall]] [[Category:Artists]] [[Category:Halls of York]]"), ("en", 21, 0, "Art Two", "[[:Category:Art]]")]
    found = category_mentions(*tables(spark, pages)).collect()
    assert {(r["page_id"], r["object"].rsplit("/", 1)[-1]) for r in found} == {(20, "New_York_City"), (20, "Hall"), (20, "Art"), (20, "York")}


def test_values_take_links_from_the_page(spark):
    text = "{{Box|a=[[Rome|the city]]|b=Ann Lee|c={{flag|France}}|d=USA|e=nobody|f= |g=ann lee}} By [[Ann Lee (painter)|Ann Lee]], later [[Other|Ann Lee]]."
    found = {(r["key"], r["via"], r["iri"].rsplit("/", 1)[-1]) for r in link_values(*tables(spark, [("en", 1, 0, "P", text)])).collect()}
    assert found == {("a", "link", "Rome"), ("b", "label", "Ann_Lee_(painter)"), ("c", "flag", "France"), ("d", "code", "United_States"), ("g", "label", "Ann_Lee_(painter)")}


@pytest.mark.parametrize("compression", ["none", "gzip", "bzip2"])
def test_export_files_read_back_as_the_same_pages(spark, folder, tmp_path, compression):
    pages = current_revisions(read_table(spark, folder, "page_revisions")).filter("wiki = 'de'").limit(150).cache()
    counts = write_export_files(pages, f"{tmp_path}/out", chunk_bytes=20_000, compression=compression).first()
    assert counts["pages"] == pages.count() and counts["chunks"] > 5
    same = ["page_id", "ns", "title", "redirect_title", "revision_id", F.date_trunc("second", "ts").cast("timestamp").alias("ts"), "contributor_name", "text"]
    back = read_export_files(spark, f"{tmp_path}/out/wiki=de", wiki="de").select(*same)
    assert back.count() == pages.count()
    assert back.exceptAll(pages.select(*same)).isEmpty()
