"""Passages that repeat across documents, found with a sparse suffix array.

A full suffix array sorts the text that follows every word. Here only the words
chosen by a minimiser are kept: of every window of word groups the one with the
smallest hash. Any repeated passage of ``min_words`` words holds a whole window,
so both copies keep the same word. Kept suffixes that begin with the same word
group meet in one task. There they are sorted, neighbours are compared, and a
match is extended to the left and right of the kept word.

A word group of a very common phrase has too many suffixes for one task. Its
windows are compared by hashes instead, which Spark adds up before it shuffles
them.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import stored

GROUP_WORDS = 8
_MIX = np.uint64(0x9E3779B97F4A7C15)


def hash_words(text: str) -> np.ndarray:
    """A non-zero 32-bit number for each word (run of characters other than ASCII white space)."""
    words = text.encode().split()
    return np.maximum(np.fromiter(map(crc32, words), np.uint32, len(words)), 1)


def hash_groups(words: np.ndarray) -> np.ndarray:
    """A hash of the ``GROUP_WORDS`` words that start at each position."""
    groups = np.zeros(max(len(words) - GROUP_WORDS + 1, 0), np.uint64)
    for i in range(GROUP_WORDS):
        groups = groups * _MIX + words[i : i + len(groups)]
    groups ^= groups >> np.uint64(29)
    groups *= np.uint64(0xBF58476D1CE4E5B9)
    return groups ^ (groups >> np.uint64(32))


def minimisers(groups: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the kept words, and the windows of ``min_words`` words that keep each.

    The windows are given by how many of their words stand from the kept word
    on: all numbers from the second to the third array's value.
    """
    window = min_words - GROUP_WORDS + 1
    n = len(groups)
    if n < window:
        return (np.empty(0, np.int64),) * 3
    strips = (
        np.lib.stride_tricks.sliding_window_view(groups[at : at + 65536 + window - 1], window).argmin(axis=1) + np.arange(at, min(at + 65536, n - window + 1))
        for at in range(0, n - window + 1, 65536)
    )
    kept, first, count = np.unique(np.concatenate(list(strips)), return_index=True, return_counts=True)
    low = first + min_words - kept
    return kept, low, low + count - 1


def hash_windows(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each start on."""
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(size):
        hashes = (hashes ^ words[starts + i]) * _MIX
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _context(words: np.ndarray, at: np.ndarray, size: int, step: int) -> np.ndarray:
    """``size`` words from each position on (step 1) or before it, nearest first (step -1); 0 beyond the text."""
    index = at[:, None] + (np.arange(size) if step > 0 else -1 - np.arange(size))
    inside = (index >= 0) & (index < len(words))
    return np.where(inside, words[np.clip(index, 0, len(words) - 1)], 0).astype(">u4")


def _context_rows(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Contexts of ``size`` words as the rows of a matrix."""
    cells = column.combine_chunks().cast(pa.binary(4 * size))
    return np.frombuffer(cells.buffers()[1], ">u4")[cells.offset * size :][: len(cells) * size].reshape(-1, size)


def _alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading words each row of ``a`` shares with that of ``b``."""
    differs = (a != b) | (a == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def match_sorted(doc: np.ndarray, right: np.ndarray, left: np.ndarray, low: np.ndarray, high: np.ndarray, min_words: int) -> np.ndarray:
    """How far the repeated text around each of the sorted suffixes reaches.

    Returns an array [any document or one with a smaller id][words before the
    kept word, words from it on][row], zero where nothing repeats. Each row is
    compared with the nearest rows of other documents on both sides. Texts that
    share only the words on the right can stand between two copies. So the
    windows of rows that are not covered by an earlier document yet are also
    looked up among all windows.
    """
    n = len(doc)
    reach = np.zeros((2, 2, n), np.int64)
    new_doc = np.concatenate(([True], doc[1:] != doc[:-1]))
    starts, of = np.flatnonzero(new_doc), np.cumsum(new_doc) - 1
    for other in (np.append(starts[1:], n)[of], starts[of] - 1):
        i = np.flatnonzero((other >= 0) & (other < n))
        j = other[i]
        r, l = _alike(right[i], right[j]), _alike(left[i], left[j])
        for side, found in enumerate((r + l >= min_words, (r + l >= min_words) & (doc[j] < doc[i]))):
            reach[side][:, i[found]] = np.maximum(reach[side][:, i[found]], (l[found], r[found]))

    before = [np.zeros(n, np.uint64)]
    for words in left.T:
        before.append((before[-1] + words) * _MIX)
    after, by_doc = np.zeros(n, np.uint64), np.argsort(doc, kind="stable")
    known = (reach[1][1] >= high) & (reach[1][0] >= min_words - low)
    for size, words in enumerate(right.T, 1):
        after = (after ^ words) * _MIX
        own = (low <= size) & (size <= high)
        if not (own & ~known).any():
            continue
        rows = by_doc[own[by_doc]]
        window = (after ^ (after >> np.uint64(31)))[rows] + before[min_words - size][rows]
        order = np.argsort(window, kind="stable")
        rows, window = rows[order], window[order]
        start = np.flatnonzero(np.concatenate(([True], window[1:] != window[:-1])))
        counts = np.diff(np.append(start, len(rows)))
        first, last = (doc[rows[np.repeat(at, counts)]] for at in (start, start + counts - 1))
        for side, found in enumerate((first != last, first < doc[rows])):
            reach[side][:, rows[found]] = np.maximum(reach[side][:, rows[found]], [[min_words - size], [size]])
    return reach


def merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Join the spans (start, end) of equal keys that overlap or touch."""
    ordered = Window.partitionBy(*keys).orderBy("start", "end")
    apart = F.col("start") > F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    numbered = spans.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("number", number)
    return numbered.groupBy(*keys, "number").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("number")


def repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = 50, rows_per_task: int = 50_000, rows_per_group: int = 20_000
) -> DataFrame:
    """(id, passages, spare) of every document that shares a passage with another one.

    ``passages`` lists the spans (first_word, end_word) of at least
    ``min_words`` words that also stand in another document, and ``spare`` those
    that stand in a document with a smaller id, which can go without losing the
    text. Words are runs of characters other than ASCII white space, counted
    from 0. Null, empty and shorter texts have no passages; rows that repeat an
    id count as one document, so they do not repeat each other. Null ids are
    left out.

    Tasks compare about ``rows_per_task`` suffixes. Word groups with more than
    ``rows_per_group`` are compared by hashes of their windows; the result is
    the same.
    """
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text")).where("text <> ''")

    def keep_words(batches):
        for batch in batches:
            for doc, content in zip(batch["id"].to_pylist(), batch["text"]):
                groups = hash_groups(hash_words(content.as_py()))
                at, low, high = minimisers(groups, min_words)
                if len(at):
                    yield pa.RecordBatch.from_pydict(
                        {"id": np.full(len(at), doc), "at": at.astype(np.int32), "low": low.astype(np.int16), "high": high.astype(np.int16), "words": groups[at].view(np.int64)}
                    )

    kept = stored(rows.mapInArrow(keep_words, "id long, at int, low short, high short, words long"), "kept-words")
    # stored, so that the join below can split the rows of a very common word group
    groups = kept.groupBy("words").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count(F.lit(1)).alias("n")).where("a <> b")
    common = stored(groups.select("words", (F.col("n") > rows_per_group).alias("hot")), "common-words")
    shared = stored(kept.join(common, "words").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "low", "high", "hot"))).alias("kept")), "shared-words")
    tasks = int((shared.agg(F.sum(F.size("kept"))).first()[0] or 0) // rows_per_task + 1)

    def cut_contexts(batches):
        """The words around each kept word; of a very common word group only the hashes of its windows."""
        for batch in batches:
            for doc, content, found in zip(batch["id"].to_pylist(), batch["text"], batch["kept"]):
                words = hash_words(content.as_py())
                at, low, high, hot = (found.values.field(c).to_numpy(zero_copy_only=False) for c in ("at", "low", "high", "hot"))
                # where an id repeats, the places may be another text's
                inside = (at + high <= len(words)) & (at + low >= min_words)
                at, low, high, hot = at[inside], low[inside], high[inside], hot[inside]
                sides = [_context(words, at[~hot], min_words, 1), _context(words, at[~hot], min_words - GROUP_WORDS, -1)]
                contexts = [[row.tobytes() for row in side] for side in sides]
                order, counts = np.argsort(hot, kind="stable"), (high - low + 1)[hot]
                first = np.repeat(at[hot] + low[hot] - min_words - np.cumsum(counts) + counts, counts)
                windows = hash_windows(words, first + np.arange(len(first)), min_words).view(np.int64)
                offsets = np.concatenate((np.zeros((~hot).sum(), np.int64), [0], np.cumsum(counts)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": np.full(len(at), doc), "at": at[order], "low": low[order], "high": high[order], "words": hash_groups(words)[at[order]].view(np.int64),
                        **{c: pa.array(side + [None] * int(hot.sum()), pa.binary()) for c, side in zip(("right", "left"), contexts)},
                        "windows": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(windows)),
                    }
                )

    contexts = stored(
        rows.join(shared, "id").mapInArrow(cut_contexts, "id long, at int, low short, high short, words long, right binary, left binary, windows array<long>"), "contexts"
    )

    def compare(batches):
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        doc, at, low, high = (table[c].to_numpy() for c in ("id", "at", "low", "high"))
        right, left = _context_rows(table["right"], min_words), _context_rows(table["left"], min_words - GROUP_WORDS)
        for earlier, (before, after) in enumerate(match_sorted(doc, right, left, low, high, min_words)):
            found = after > 0
            yield pa.RecordBatch.from_pydict(
                {"id": doc[found], "earlier": np.full(found.sum(), bool(earlier)), "start": (at - before)[found].astype(np.int32), "end": (at + after)[found].astype(np.int32)}
            )

    sorted_suffixes = contexts.where("right is not null").drop("windows").repartition(tasks, "words").sortWithinPartitions("words", "right", "id", "at")
    spans = sorted_suffixes.mapInArrow(compare, "id long, earlier boolean, start int, end int")

    windows = contexts.where("right is null").select("id", "words", (F.col("at") + F.col("low") - min_words).alias("first"), F.posexplode("windows").alias("k", "window"))
    # stored for the same reason as the common word groups
    held = stored(windows.groupBy("words", "window").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b"), "common-windows")
    start = F.col("first") + F.col("k")
    common_spans = windows.join(held, ["words", "window"]).select(
        "id", F.explode(F.when(F.col("a") < F.col("id"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("earlier"), start.alias("start"), (start + min_words).alias("end")
    )
    merged = merge_spans(spans.union(common_spans), ["id", "earlier"])
    listed = lambda which: F.array_sort(F.collect_list(F.when(which, F.struct(F.col("start").alias("first_word"), F.col("end").alias("end_word")))))
    return merged.groupBy(F.col("id").alias(id_column)).agg(listed(~F.col("earlier")).alias("passages"), listed(F.col("earlier")).alias("spare"))


def remove_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of each span (first word, end word) and the white space after them."""
    data = text.encode()
    words = np.frombuffer(data, np.uint8)
    inside = np.concatenate(([False], ~((words == 32) | ((words >= 9) & (words <= 13)))))
    starts = np.append(np.flatnonzero(inside[1:] & ~inside[:-1]), len(data))
    parts, at = [], 0
    for first, end in spans:
        parts.append(data[at : starts[first]])
        at = starts[end]
    return b"".join([*parts, data[at:]]).decode()


def drop_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` with all its columns, where a passage repeated from a document with a smaller id is cut out.

    A document that consists of such passages alone keeps its row with an empty
    text. Rows without an id, and different texts under one id, stay as they are.
    """
    content = F.xxhash64(text)
    single = docs.groupBy(F.col(id_column).cast("long").alias("of")).agg(F.min(content).alias("a"), F.max(content).alias("b")).where("a = b").select("of")
    spare = repeated_passages(docs, id_column, text, min_words).where(F.size("spare") > 0).select(F.col(id_column).alias("of"), "spare").join(single, "of", "left_semi")

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None or t is None else remove_words(t, [(x["first_word"], x["end_word"]) for x in s]) for t, s in zip(texts, spans)], dtype="object")

    # else a filter on the text would cut every text a second time
    cut = cut.asNondeterministic()
    rows = docs.select(F.struct(*docs.columns).alias("doc")).join(spare, F.col(f"doc.{id_column}") == F.col("of"), "left")
    return rows.select(*(cut(F.col("doc")[text], "spare").alias(text) if c == text else F.col("doc")[c].alias(c) for c in docs.columns))
