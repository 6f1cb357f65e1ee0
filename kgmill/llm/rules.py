"""Quality rules run as a short-circuit cascade, cheapest rejection first.

Each rule looks at whole texts and says which it rejects. The cascade times every rule on a
small sample and counts what it rejects there, then runs the rules in order of rejections per
second: a text that one rule rejects is not looked at again. A text is kept if no rule rejects
it, so the order changes the cost and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgmill.llm.scan import SPACE, lines, mix, ngrams, repeated, row_sums, slices, span_hashes, text_bytes, text_function, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = True
#: Everything but white space, digits and ASCII punctuation.
SPELLED = LETTERS.copy()
SPELLED[128:] = True


class Rule(NamedTuple):
    """``rejects(data, offsets)`` marks the texts that fail."""

    name: str
    rejects: Callable[[np.ndarray, np.ndarray], np.ndarray]


def repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    row, start, end = lines(data, offsets)
    solid = np.concatenate([[0], np.cumsum(~SPACE[data])])
    filled = solid[end] > solid[start]
    row = row[filled]
    keys = mix(span_hashes(data, start[filled], end[filled], fold_case=False) + mix(row.astype(np.uint64)))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return np.bincount(row[later], minlength=len(offsets) - 1).astype(np.int64)


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines and words in repeated 3-word windows."""
    found = words(data, offsets, ~SPACE, fold_case=False)
    windows, at = ngrams(found, 3)
    at = at[repeated(mix(windows + mix(found.row[at].astype(np.uint64))))]
    again = np.zeros(len(found.hash), bool)
    for k in range(3):
        again[at + k] = True
    return {
        "n_words": np.diff(found.first),
        "word_chars": row_sums(~SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": row_sums(SYMBOLS[data], offsets),
        "n_dup_lines": repeated_lines(data, offsets),
        "n_repeat_words": row_sums(again, found.first),
    }


def _symbol_rich(data, offsets):
    return 10 * row_sums(SYMBOLS[data], offsets) > np.diff(words_at(data, offsets))


def words_at(data: np.ndarray, offsets: np.ndarray, alone: np.ndarray | None = None) -> np.ndarray:
    """Running count of words at each offset; bytes marked in ``alone`` begin a word wherever they stand."""
    solid = ~SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    if alone is not None:
        begins |= alone
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    return np.concatenate([[0], np.cumsum(begins)])[offsets]


def _shouted(data, offsets):
    return 2 * row_sums(UPPER[data], offsets) > row_sums(LETTERS[data], offsets)


def _unspelled(data, offsets):
    return 5 * row_sums(SPELLED[data], offsets) < 3 * row_sums(~SPACE[data], offsets)


def _odd_word_length(data, offsets):
    length = row_sums(~SPACE[data] & ((data & 0xC0) != 0x80), offsets)
    count = np.diff(words_at(data, offsets))
    return (length < 2 * count) | (length > 15 * count)


def _line_repeats(data, offsets):
    return 2 * repeated_lines(data, offsets) > row_sums(data == 10, offsets) + 1


#: Rejects texts with more than one symbol in ten words, mostly capital letters, mostly signs and digits,
#: words of under 2 or over 15 characters on average, or more than half of the lines repeated.
RULES = (
    Rule("symbols", _symbol_rich), Rule("capitals", _shouted), Rule("signs", _unspelled),
    Rule("word_length", _odd_word_length), Rule("repeated_lines", _line_repeats),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", sample_rows: int = 500) -> list[Rule]:
    """The rules by rejections per second on the first ``sample_rows`` texts, best first."""
    sample = pa.array([r[0] for r in docs.select(text_col).take(sample_rows)], pa.string())
    worth = {}
    for rule in rules:
        began, rejected = time.thread_time(), 0
        for part in slices(sample):
            rejected += int(rule.rejects(*text_bytes(part)).sum())
        worth[rule.name] = (rejected + 1) / (time.thread_time() - began + 1e-6)
    return sorted(rules, key=lambda r: -worth[r.name])


def passes(rules: Sequence[Rule], data: np.ndarray, offsets: np.ndarray, open_rows: np.ndarray | None = None) -> np.ndarray:
    """Run the cascade over the ``open_rows`` (default all); the others do not pass."""
    rows = np.arange(len(offsets) - 1) if open_rows is None else np.flatnonzero(open_rows)
    total = len(offsets) - 1
    if len(rows) < total:
        data, offsets = _take(data, offsets, rows)
    for rule in rules:
        if not len(rows):
            break
        good = np.flatnonzero(~rule.rejects(data, offsets))
        if len(good) < len(rows):
            rows = rows[good]
            data, offsets = _take(data, offsets, good)
    out = np.zeros(total, bool)
    out[rows] = True
    return out


def _take(data, offsets, rows):
    keep = np.zeros(len(offsets) - 1, bool)
    keep[rows] = True
    sizes = np.diff(offsets)
    return data[np.repeat(keep, sizes)], np.concatenate([[0], np.cumsum(sizes[keep])])


def judge_texts(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", into: str = "verdict",
    min_words: int = 50, max_repeat_percent: int = 50,
) -> DataFrame:
    """``docs`` with a struct column of the text's counts, ``base_failed`` and ``kept``.

    ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` percent of them in
    3-word windows that recur in the text. The cascade sees only the other texts. A null text
    counts as empty and fails. Rows are never joined, so repeated ids and null ids keep their own
    verdicts, and other columns stay as they are.
    """
    ordered = order_rules(docs, rules, text_col)

    def run(data, offsets):
        counts = text_counts(data, offsets)
        n = counts["n_words"]
        failed = (n < min_words) | (100 * counts["n_repeat_words"] > max_repeat_percent * n)
        counts |= {"base_failed": failed, "kept": passes(ordered, data, offsets, ~failed)}
        return pa.StructArray.from_arrays([pa.array(v) for v in counts.values()], list(counts))

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return docs.withColumn(into, text_function(run, schema)(F.col(text_col)))
