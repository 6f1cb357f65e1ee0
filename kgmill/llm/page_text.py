"""Main text of web pages, with what a site repeats on every page left out.

Pages of one host come from one template. Each page's block tree is aligned with that of the
host's shortest page by simple tree matching. A text that stands at the same place and reads the
same on nearly all pages is part of the template, unless it is a heading; what varies there is content. Menus, footers,
forms, adverts, comments and the like may vary too; their elements and class names tell them apart.
The counts behind the template are taken over all pages of the host, not a sample.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.llm.dom import TITLES, Node, align, parse, runs
from kgmill.llm.stored import sent_if_small, stored

#: Bytes of sample pages up to which they go to the executors; beyond, the pages are shuffled by host.
SENT_BYTES = 32 << 20
#: Pages that have to agree before a text counts as part of the template, and the share of them.
LEAST_PAGES = 5
LEAST_SHARE = 0.9


def _main(root: Node) -> Node:
    """The only ``main`` or ``article`` outside page furniture, or the whole page."""
    for tag in ("article", "main"):
        found, todo = [], [root]
        while todo:
            node = todo.pop()
            if node.tag == tag and not node.silent:
                found.append(node)
            elif not node.silent:
                todo.extend(node.children())
        if len(found) == 1:
            return found[0]
    return root


def page_blocks(html: str | None, sample: str | None) -> list[tuple[str, int, bool]]:
    """Blocks of readable text in page order.

    With each: the number of the text in ``sample``, a page of the same host, that stands at the
    same place (-1: none), and whether both read the same.
    """
    root = parse(html or "")
    places = {}
    if sample is not None:
        tree, numbers = _numbered(sample)
        for own, other in align(root, tree):
            places[id(own)] = [(x, numbers[id(other), i]) for i, x in enumerate(runs(other)) if isinstance(x, str)]
    main, out = _main(root), []

    # The parts still to be read, the next one last: a page may nest its blocks deeper than Python its calls.
    todo: list[tuple] = [(main, -1, False)]
    while todo:
        part, number, same = todo.pop()
        if isinstance(part, str):
            out.append((part, number, same))
            continue
        if part.silent or (part.tag == "header" and main is root):
            continue
        known = iter(() if part.tag in TITLES else places.get(id(part), ()))
        own = []
        for inner in runs(part):
            text, number = (None, -1) if isinstance(inner, Node) else next(known, (None, -1))
            own.append((inner, number, inner == text))
        todo.extend(reversed(own))
    return out


@lru_cache(maxsize=64)
def _numbered(html: str) -> tuple[Node, dict]:
    tree, numbers, todo = parse(html), {}, []
    todo.append(tree)
    while todo:
        node = todo.pop()
        for i, part in enumerate(runs(node)):
            if isinstance(part, str):
                numbers[id(node), i] = len(numbers)
        todo.extend(node.children())
    return tree, numbers


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", into: str = "text") -> DataFrame:
    """``(id, url, text)`` per row: the blocks of the page's main text, joined by ``\\n``.

    Character references are decoded and white space in a block becomes one space. A null or empty
    page has an empty text. Pages without a host in their URL, and those of hosts with few pages,
    lose page furniture only. Repeated rows are returned as often.
    """
    host = F.nullif(F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    # Each task passes on one page for a host.
    samples = own.where("host is not null and length(html) > 0").groupBy(F.col("host").alias("site")).agg(
        F.count("*").alias("n"), F.min_by("html", F.struct(F.length("html"), F.xxhash64("html"))).alias("sample")
    ).where(F.col("n") >= LEAST_PAGES).drop("n")
    samples = stored(samples, "sample-pages")
    if (samples.agg(F.sum(F.octet_length("sample"))).first()[0] or 0) <= SENT_BYTES:
        samples = F.broadcast(samples)

    def cut(html: pa.Array, sample: pa.Array) -> pa.Array:
        found = [page_blocks(h, s) for h, s in zip(html.to_pylist(), sample.to_pylist())]
        return pa.array([[{"text": t, "place": p, "same": s} for t, p, s in page] for page in found],
                        pa.list_(pa.struct([("text", pa.string()), ("place", pa.int32()), ("same", pa.bool_())])))

    blocks = F.arrow_udf(cut, "array<struct<text:string,place:int,same:boolean>>")
    cut_pages = stored(own.join(samples, F.col("host") == F.col("site"), "left").select(
        "id", "url", "host", blocks("html", "sample").alias("blocks")), "page-blocks")
    # A page that mostly reads like the sample is a copy of it and says nothing about the template.
    same = F.aggregate("blocks", F.lit(0), lambda n, b: n + F.when(b["same"], F.length(b["text"])).otherwise(0))
    every = F.aggregate("blocks", F.lit(0), lambda n, b: n + F.length(b["text"]))
    template = (
        cut_pages.where(2 * same < every).select("host", F.explode("blocks").alias("b")).where("b.place >= 0")
        .groupBy("host", "b.place").agg(F.count("*").alias("n"), F.count_if("b.same").alias("same"))
        .where((F.col("n") >= LEAST_PAGES) & (F.col("same") >= LEAST_SHARE * F.col("n")))
        .groupBy(F.col("host").alias("site")).agg(F.collect_list("place").alias("fixed"))
    )
    varying = F.filter("blocks", lambda b: ~(b["same"] & F.coalesce(F.array_contains("fixed", b["place"]), F.lit(False))))
    return cut_pages.join(sent_if_small(stored(template, "site-templates")), F.col("host") == F.col("site"), "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.array_join(F.transform(varying, lambda b: b["text"]), "\n").alias(into))
