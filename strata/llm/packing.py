"""Packing texts into training sequences of several permitted lengths.

Texts are cut where they exceed the longest sequence and dealt into groups by a
hash. Within a group, pieces are placed largest first into the open sequence
that they fill best. If none has room, a new one is opened at the length that
costs least for what is still to be placed, and in the end every sequence shrinks
to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_LENGTHS = (1024, 2048, 4096, 8192, 16384, 32768)


def sequence_cost(length: int, fixed: float = 1024, attention: float = 65536) -> float:
    """Cost of training on one sequence: a fixed part, one unit a token, and attention that grows with the square."""
    return fixed + length + length * length / attention


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...], cost=sequence_cost) -> tuple[np.ndarray, np.ndarray]:
    """Bin number of each size, and the final length of each bin; no size may exceed the longest length."""
    lengths, left = sorted(lengths), int(sizes.sum())
    bins, used, opened = np.empty(len(sizes), np.int64), [], []
    room: list[tuple[int, int]] = []  # (free tokens, bin), sorted
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free = min((n for n in lengths if n >= size), key=lambda n: cost(n) / min(n, left))
            b = len(used)
            used.append(0)
            opened.append(free)
        bins[i] = b
        used[b] += size
        left -= size
        if free > size:
            insort(room, (free - size, b))
    return bins, np.array(lengths)[np.searchsorted(lengths, used)] if used else np.empty(0, np.int64)


def cut_text(text: str, longest: int) -> list[tuple[int, str]]:
    """Pieces (first byte, text) of at most ``longest`` UTF-8 bytes that never split a character."""
    data, pieces, start = text.encode(), [], 0
    while start < len(data):
        end = min(start + longest, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        pieces.append((start, data[start:end].decode()))
        start = end
    return pieces


def pack_sequences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    lengths: tuple[int, ...] = SEQUENCE_LENGTHS,
    separator: str = "\n",
    group_bytes: int = 16 << 20,
) -> DataFrame:
    """One row per sequence for a byte-level model, where a token is one UTF-8 byte.

    Columns: ``sequence_id``; ``capacity``, one of ``lengths``; ``used``, the
    bytes filled; ``doc_ids``, ``starts`` and ``sizes``, which say for each
    piece whose text it is, at which byte it starts there and how long it is;
    and ``text``, the pieces in that order, each followed by ``separator``.
    Every byte of every text is in exactly one sequence. Null and empty texts
    are in none. Rows that repeat an id are packed each.
    """
    end, longest = len(separator.encode()), max(lengths)
    filled = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text")).where("text <> ''")
    total = filled.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0

    def pieces(batches):
        for batch in batches:
            for doc, content in zip(batch["doc_id"].to_pylist(), batch["text"]):
                parts = cut_text(content.as_py(), longest - end)
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array([doc] * len(parts), pa.int64()), "start": pa.array([p[0] for p in parts], pa.int64()), "text": [p[1] for p in parts]})

    short = filled.where(F.octet_length("text") <= longest - end).select("doc_id", F.lit(0).cast("long").alias("start"), "text")
    long = filled.where(F.octet_length("text") > longest - end).mapInArrow(pieces, "doc_id long, start long, text string")
    group = F.pmod(F.xxhash64("doc_id", "start", F.crc32("text")), F.lit(total // group_bytes + 1))

    def join(texts: pa.ChunkedArray, offsets: pa.Array) -> pa.Array:
        ended = pa.compute.binary_join_element_wise(texts.combine_chunks(), "", separator)
        return pa.compute.binary_join(pa.ListArray.from_arrays(offsets, ended), "")

    return _pack_groups(short.union(long).withColumn("group", group), "text", "string", lengths, end, pa.compute.binary_length, join)


def pack_token_ids(
    encoded: DataFrame,
    separator: int,
    id_column: str = "doc_id",
    ids: str = "ids",
    lengths: tuple[int, ...] = SEQUENCE_LENGTHS,
    group_tokens: int = 4 << 20,
) -> DataFrame:
    """One row per sequence of token ids, for texts already encoded (as by ``encode_texts``).

    The columns are those of ``pack_sequences`` with lengths and places counted
    in tokens, and ``tokens`` (array of int) instead of ``text``: the pieces,
    each followed by the id ``separator``. Every id is in exactly one sequence.
    Null and empty lists are in none, and null ids in a list are left out.
    """
    longest = max(lengths) - 1
    filled = encoded.select(F.col(id_column).cast("long").alias("doc_id"), F.array_compact(ids).cast("array<int>").alias("tokens")).where(F.size("tokens") > 0)
    total = filled.agg(F.sum(F.size("tokens").cast("long"))).first()[0] or 0
    starts = F.explode(F.sequence(F.lit(0), F.size("tokens") - 1, F.lit(longest)))
    pieces = filled.withColumn("start", starts).select(
        "doc_id", F.col("start").cast("long").alias("start"), F.slice("tokens", F.col("start") + 1, F.lit(longest)).alias("tokens")
    )
    group = F.pmod(F.xxhash64("doc_id", "start", "tokens"), F.lit(total // group_tokens + 1))

    def join(tokens: pa.ChunkedArray, offsets: pa.Array) -> pa.Array:
        lists, bins = tokens.combine_chunks(), offsets.to_numpy()
        ends = np.cumsum(np.concatenate(([0], pa.compute.list_value_length(lists).to_numpy())))
        values = np.insert(lists.flatten().to_numpy(), ends[1:], separator)
        return pa.ListArray.from_arrays(pa.array(ends[bins] + bins, pa.int32()), pa.array(values, pa.int32()))

    return _pack_groups(pieces.withColumn("group", group), "tokens", "array<int>", lengths, 1, pa.compute.list_value_length, join)


def _pack_groups(pieces: DataFrame, content: str, kind: str, lengths: tuple[int, ...], end: int, measure, join) -> DataFrame:
    """Pack the pieces (doc_id, start, ``content``) of each ``group``; ``end`` is what the separator adds to each.

    ``measure`` gives the lengths of pieces, and ``join`` puts those between
    each two offsets together.
    """

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        sizes = measure(table[content]).to_numpy().astype(np.int64)
        bins, capacity = best_fit(sizes + end, lengths)
        order = np.argsort(bins, kind="stable")
        offsets = pa.array(np.searchsorted(bins[order], np.arange(len(capacity) + 1)), pa.int32())
        table = table.take(pa.array(order)).combine_chunks()
        lists = lambda values: pa.ListArray.from_arrays(offsets, values)
        return pa.table(
            {
                "sequence_id": [f"{key[0].as_py()}-{b}" for b in range(len(capacity))],
                "capacity": pa.array(capacity, pa.int32()),
                "used": pa.array(np.bincount(bins, sizes + end).astype(np.int32)),
                "doc_ids": lists(table["doc_id"].combine_chunks()),
                "starts": lists(table["start"].combine_chunks()),
                "sizes": lists(pa.array(sizes[order], pa.int32())),
                content: join(table[content], offsets),
            }
        )

    schema = f"sequence_id string, capacity int, used int, doc_ids array<long>, starts array<long>, sizes array<int>, {content} {kind}"
    return pieces.groupBy("group").applyInArrow(pack, schema)
