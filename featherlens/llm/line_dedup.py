"""Removal of repeated runs of lines by winnowing.

A window starts at every line and holds as many lines as it takes to reach a number of words. The line with the least
hash in a window is its fingerprint, so two equal windows have the same fingerprint, and neighbouring windows mostly
share one. Only windows whose fingerprint occurs again elsewhere are compared at all: each is looked up by its whole
content, which extends the match from the fingerprint to both sides, and goes if the same window stands earlier.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featherlens.llm.hashing import BASE, U, Words, mix, powers, range_hash, running_hash, text_slices
from featherlens.llm.tables import read, text_key, texts
from featherlens.session import ship_package, stored

#: A run of lines must have so many words to count as a repeat; a shorter line alone, such as a heading, stays.
RUN_WORDS = 8


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, text index) of all lines without their line ends; n line ends make n + 1 lines."""
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    texts_ = np.arange(len(offsets) - 1)
    text = np.concatenate([texts_, owner])
    starts, ends = np.concatenate([offsets[:-1], breaks + 1]), np.concatenate([offsets[1:], breaks])
    order = np.lexsort((starts, text))
    return starts[order], ends[np.lexsort((ends, text))], text[order]


def run_bounds(count: np.ndarray, first: np.ndarray, text: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(first line, number of lines) of the shortest windows with `words` words from and up to each line.

    Windows of both kinds together cover every line of any run that has so many words.
    """
    upto = np.concatenate([[0], np.cumsum(count)])
    lines = np.arange(len(count))
    stop = np.searchsorted(upto, upto[:-1] + words)
    start = np.searchsorted(upto, upto[1:] - words, side="right") - 1
    ahead, back = stop <= first[text + 1], start >= first[text]
    pairs = np.unique(np.concatenate([lines[ahead] << 32 | stop[ahead], start[back] << 32 | lines[back] + 1]))
    return pairs >> 32, (pairs & 0xFFFFFFFF) - (pairs >> 32)


def line_windows(docs: DataFrame, run_words: int) -> DataFrame:
    """doc_id, key, line, lines, fingerprint, content of every window."""

    def windows(batches):
        for rows, data, offsets in text_slices(batches):
            starts, ends, text = line_bounds(data, offsets)
            words = Words(data, offsets).starts
            count = np.searchsorted(words, ends) - np.searchsorted(words, starts)
            hashes = range_hash(running_hash(data), starts, ends) ^ mix((ends - starts + 1).astype(U))
            first = np.searchsorted(text, np.arange(len(offsets)))
            line, size = run_bounds(count, first, text, run_words)
            sums = np.concatenate([np.zeros(1, U), np.cumsum(hashes * powers(BASE, len(hashes)))])
            content = range_hash(sums, line, line + size)
            # The fingerprint is the least hash of the lines with words: few in a window, however many others it has.
            full = np.flatnonzero(count)
            at, stop = np.searchsorted(full, line), np.searchsorted(full, line + size)
            low, longer = hashes[full[at]] if len(full) else hashes[line], np.flatnonzero(stop - at > 1)
            while len(longer):
                at[longer] += 1
                low[longer] = np.minimum(low[longer], hashes[full[at[longer]]])
                longer = longer[stop[longer] - at[longer] > 1]
            owner = pa.array(text[line])
            yield pa.record_batch([
                rows.column(0).take(owner), rows.column(1).take(owner),
                pa.array((line - first[text[line]]).astype(np.int32)), pa.array(size.astype(np.int32)),
                pa.array(low.view(np.int64)), pa.array(content.view(np.int64))],
                ["doc_id", "key", "line", "lines", "fingerprint", "content"])

    ship_package(docs.sparkSession)
    return docs.select("doc_id", "key", "text").mapInArrow(
        windows, "doc_id long, key binary, line int, lines int, fingerprint long, content long")


def repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """doc_id, key, runs: per document the (line, lines) of windows that stand earlier in the corpus as well."""
    windows = stored(line_windows(docs, run_words).distinct(), "line-windows")
    shared = windows.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key", "line")
    candidates = windows.join(shared, "fingerprint", "left_semi").withColumn("place", place)
    first = (candidates.groupBy("content").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .filter("n > 1").select("content", "first"))
    return (candidates.join(first, "content").filter("place <> first")
            .groupBy("doc_id", "key").agg(F.collect_list(F.struct("line", "lines")).alias("runs")))


def drop_repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Documents without the lines that repeat earlier text; adds n_removed_lines.

    A line goes if it lies in a run of whole lines with at least `run_words` words that also occurs earlier: in a
    document with a smaller doc_id, or further up in the same one. All comparisons are made on the input, so what goes
    does not depend on what else went. Other lines stay as they are, in order. A null text stays null; a null doc_id
    counts as larger than any other; rows that repeat a document get the same result; further columns are kept, one
    named n_removed_lines is replaced. A text may become empty; its row stays.
    """
    keyed = texts(docs).withColumn("key", text_key())
    runs = repeated_lines(keyed, run_words).withColumnsRenamed({"doc_id": "run_id", "key": "run_key"})
    base = docs.drop("n_removed_lines")
    same = (F.col("doc_id").cast("long").eqNullSafe(F.col("run_id"))
            & (text_key(F.coalesce("text", F.lit(""))) == F.col("run_key")))
    joined = base.join(runs, same, "left")
    cut = F.pandas_udf(without_lines, "text string, removed int")(F.when(F.col("runs").isNotNull(), F.col("text")), "runs")
    return (joined.withColumn("runs", cut)
            .select(*[F.coalesce("runs.text", "text").alias(c) if c == "text" else F.col(c) for c in base.columns],
                    F.coalesce("runs.removed", F.lit(0)).alias("n_removed_lines")))


def without_lines(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """Each text without the lines of its runs, and how many lines that takes away; null where nothing goes."""
    kept, removed = [], []
    for whole, found in zip(text, runs, strict=True):
        if whole is None:
            kept.append(None)
            removed.append(None)
            continue
        lines, left, upto = whole.split("\n"), [], 0
        for run in sorted(found, key=lambda run: run["line"]):
            left += lines[upto:run["line"]]
            upto = max(upto, run["line"] + run["lines"])
        left += lines[upto:]
        kept.append("\n".join(left))
        removed.append(len(lines) - len(left))
    return pd.DataFrame({"text": kept, "removed": pd.array(removed, dtype="Int32")})


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without repeated runs of lines: doc_id, text, n_removed_lines."""
    return drop_repeated_lines(read(spark, base_dir, "documents").select("doc_id", "text"))
