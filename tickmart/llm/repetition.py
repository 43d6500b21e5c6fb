"""Quality rules on repetition, from a suffix array over the words of each text.

Neighbours in the suffix array share the longest prefixes, so the longest common prefixes with
both neighbours tell, for each word, how long the longest passage is that begins there and
recurs in the text. These passages are the maximal repeats; a text fails if they cover too much
of it or if one of them is too long.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickmart.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\r\x0b\x0c"
#: Words that are sorted together; a longer text is sorted alone.
WORDS_AT_ONCE = 300_000
MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
            " covered_words bigint, longest_repeat bigint")


def longest_repeats(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there on that recurs in its text.

    ``words`` are word numbers, ``texts`` the (ascending) number of each word's text. The suffix
    array is built by doubling: ranks of 2h words come from the ranks of h words at two places.
    Only suffixes that are not yet told apart are sorted again.
    """
    n = len(words)
    end = np.searchsorted(texts, texts, "right")  # of each word's text
    key = texts * (words.max(initial=0) + 1) + words
    open_, rank, levels, h = np.arange(n), np.zeros(n, np.int64), [], 1
    while len(open_):
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        sizes = np.diff(np.r_[new, len(key)])
        old = rank[open_]
        groups = np.flatnonzero(np.r_[True, old[1:] != old[:-1]])
        first = np.repeat(groups, np.diff(np.r_[groups, len(old)]))
        rank[open_] = old + np.repeat(new, sizes) - first
        levels.append(rank.copy())
        open_ = open_[np.repeat(sizes > 1, sizes)]
        after = open_ + h
        inside = after < end[open_]
        key = rank[open_] * (n + 1) + np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        h *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    common = (levels[0][suffixes[:-1]] == levels[0][suffixes[1:]]).astype(np.int64) if levels else np.zeros(0, np.int64)
    # most neighbours share one word at most; the others are compared from the longest step down
    pairs = np.flatnonzero(levels[1][suffixes[:-1]] == levels[1][suffixes[1:]]) if len(levels) > 1 else np.zeros(0, np.int64)
    left, right, shared = suffixes[pairs], suffixes[pairs + 1], np.zeros(len(pairs), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        both = np.flatnonzero((left < n) & (right < n))
        same = both[levels[k][left[both]] == levels[k][right[both]]]
        for x in (shared, left, right):
            x[same] += 1 << k
    common[pairs] = shared
    longest = np.zeros(n, np.int64)
    longest[suffixes] = np.maximum(np.r_[common, 0][:n], np.r_[0, common][:n])
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """For each of n places, whether a span covers it."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def measure(texts: list[str], least: int) -> list[tuple[int, ...]]:
    """The columns of ``MEASURES`` for each text; repeats of ``least`` words or more count as covered."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    split = [t.encode().split() for t in texts]
    sizes = np.array([len(s) for s in split])
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
    text_of = np.repeat(np.arange(len(texts)), sizes)
    longest = longest_repeats(words, text_of)

    def per_text(values: np.ndarray) -> list[int]:
        return np.bincount(text_of, values, len(texts)).astype(int).tolist()

    at3, at = np.flatnonzero(longest >= 3), np.flatnonzero(longest >= least)
    repeated = per_text(covered(at3, np.full(len(at3), 3), len(words)))
    long = per_text(covered(at, longest[at], len(words)))
    greatest = np.zeros(len(texts), np.int64)
    np.maximum.at(greatest, text_of, longest)
    out = []
    for i, t in enumerate(texts):
        lines = [x for x in t.split("\n") if x.strip(SPACE)]
        out.append((int(sizes[i]), len(t) - sum(map(t.count, SPACE)), sum(map(t.count, SYMBOLS)),
                    len(lines) - len(set(lines)), repeated[i], long[i], int(greatest[i])))
    return out


def repetition(docs: DataFrame, least: int = 8) -> DataFrame:
    """``doc_id`` and the measures of each text: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    three-word windows that recur), ``covered_words`` (words in repeats of ``least`` words or
    more) and ``longest_repeat``.

    A null text counts as empty; an empty text has zeros everywhere. Repeated rows each get
    their own; an empty table gives no rows; other columns are ignored.
    """
    names = ["doc_id", *(c.split()[0] for c in MEASURES.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, rows, first, waiting = [t or "" for t in b.column("text").to_pylist()], [], 0, 0
            for i, t in enumerate(texts):
                waiting += len(t) // 6 + 1  # about the number of words
                if waiting >= WORDS_AT_ONCE or i == len(texts) - 1:
                    rows += measure(texts[first:i + 1], least)
                    first, waiting = i + 1, 0
            if rows:
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*rows))], names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {MEASURES}")


def document_quality(spark: SparkSession, root: str, max_covered: float = 0.3, max_repeat: int = 100) -> DataFrame:
    """Every document's repetition measures and whether it is kept.

    Documents go that have under 50 words, over half their words in recurring three-word
    windows, over ``max_covered`` of them in longer repeats, or a repeat of over ``max_repeat`` words.
    """
    found = repetition(read_table(spark, root, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    repetitive = (F.col("covered_words") > max_covered * F.col("n_words")) | (F.col("longest_repeat") > max_repeat)
    return found.withColumns({"base_failed": failed, "kept": ~failed & ~repetitive})
