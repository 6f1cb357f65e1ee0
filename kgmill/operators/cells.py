"""Cells of the tables on wiki pages, with row and column spans filled in."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.functions.text import mask_comments
from kgmill.sources.dump import current_revisions

CELLS = "array<struct<table_no:int,line:int,row:int,column:int,header:boolean,filled:boolean,text:string>>"
#: Links and templates hold pipes that do not end a cell.
NESTED = re.compile(r"\[\[[^\[\]]*\]\]|\{\{[^{}]*\}\}")
SPAN = re.compile(r"\b(row|col)span\s*=\s*[\"']?\s*(\d+)", re.I)
#: Browsers fill no more columns than this for one cell.
MOST_COLUMNS = 1000


def _split_cells(line: str) -> list[tuple[bool, dict, str]]:
    """The cells that begin on a line: header or not, spans by ``row`` and ``col``, and text."""
    header = line[0] == "!"
    held = []

    def hide(match):
        held.append(match[0])
        return f"\x00{len(held) - 1}\x01"

    # From the inside out, so that a link in a template is hidden too.
    body, count = line[1:], 1
    while count:
        body, count = NESTED.subn(hide, body)

    def show(text):
        while "\x00" in text:
            text = re.sub("\x00(\\d+)\x01", lambda m: held[int(m[1])], text)
        return text.strip()

    out = []
    for part in re.split(r"\|\||!!" if header else r"\|\|", body):
        before, bar, after = part.partition("|")
        spans = {kind.lower(): int(n) for kind, n in SPAN.findall(before)} if bar else {}
        out.append((header, spans, show(after if bar else before)))
    return out


def table_cells(text: str) -> list[tuple]:
    """All cells of a page's tables in order; a table inside a cell is part of that cell's text."""
    tables, depth = [], 0
    for number, line in enumerate(text.replace("\x00", "").split("\n"), 1):
        line = line.strip()
        if line.startswith("{|"):
            depth += 1
            if depth == 1:
                tables.append([[]])
                continue
        if not depth:
            continue
        rows = tables[-1]
        if depth == 1 and line.startswith("|-"):
            rows.append([])
        elif depth == 1 and line[:1] in ("|", "!") and not line.startswith(("|}", "|+")):
            rows[-1] += [[number, *cell] for cell in _split_cells(line)]
        elif depth > 1 or not line.startswith(("|}", "|+")):
            if rows[-1]:
                rows[-1][-1][-1] = f"{rows[-1][-1][-1]}\n{line}".strip()
        depth -= line.startswith("|}")
    return [(n, *cell) for n, rows in enumerate(tables, 1) for cell in _grid([r for r in rows if r])]


def _grid(rows: list[list]) -> list[tuple]:
    """Place cells in columns. A cell that spans several rows or columns is repeated in each, marked as filled."""
    out, below = [], {}
    for row, cells in enumerate(rows, 1):
        column, waiting = 1, list(reversed(cells))
        while waiting or any(c >= column for c in below):
            if column in below:
                left, (line, header, text) = below.pop(column)
                out.append((line, row, column, header, True, text))
                if left > 1:
                    below[-column] = (left - 1, (line, header, text))
                column += 1
            elif not waiting:
                column += 1
            else:
                line, header, spans, text = waiting.pop()
                for k in range(min(max(spans.get("col", 1), 1), MOST_COLUMNS)):
                    if column in below:
                        break
                    out.append((line, row, column, header, k > 0, text))
                    if spans.get("row", 1) > 1:
                        below[-column] = (spans["row"] - 1, (line, header, text))
                    column += 1
        # What was put off in this row (negative columns) is due in the next.
        below = {abs(c): cell for c, cell in below.items()}
    return out


def _page_cells(texts: pd.Series) -> pd.Series:
    names = ("table_no", "line", "row", "column", "header", "filled", "text")
    return texts.map(lambda text: [dict(zip(names, cell)) for cell in table_cells(text or "")])


def cell_table(revisions: DataFrame) -> DataFrame:
    """One row per cell of the tables on current Main pages: table, row and column numbers from 1, and the source line.

    A cell over several rows or columns has a row for each place it covers; all but the first are
    ``filled``. Only pages that hold a table are sent to Python.
    """
    pages = current_revisions(revisions).filter((F.col("ns") == 0) & F.col("text").contains("{|"))
    return pages.select("wiki", "page_id", F.inline(F.pandas_udf(_page_cells, CELLS)(mask_comments("text"))))
