"""Byte-level BPE encoding and decoding of whole tables.

A corpus repeats its words, so each distinct word is encoded once. Documents are
taken in blocks. A block lists its distinct words and turns its texts into
numbers that point into that list. The words of all blocks are shuffled together
and encoded, their token ids return to the blocks, and each text is put together
by position.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

# How texts are split into words before encoding; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_split = regex.compile(SPLIT_PATTERN).findall


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


def _blocks(batches, block_bytes: int):
    """(name, ids, texts) of consecutive rows with about ``block_bytes`` of text.

    The same rows in the same order give the same blocks, so a task that runs
    again repeats its names.
    """
    name, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
    for batch in batches:
        for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
            content = text.as_py() or ""
            ids.append(doc)
            texts.append(content)
            size += len(content)
            if size >= block_bytes:
                yield name, ids, texts
                name, ids, texts, size = name + 1, [], [], 0
    if ids:
        yield name, ids, texts


def _count_up(numbers: dict[str, int], words: list[str]) -> None:
    """Number the words that are new, in order of appearance."""
    for word in dict.fromkeys(words):
        numbers.setdefault(word, len(numbers))


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers byte plane by byte plane: most high bytes are alike."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def gather_lists(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Join the lists ``picks``; list ``p`` is ``flat[starts[p] : starts[p] + sizes[p]]``."""
    taken = sizes[picks]
    ends = np.cumsum(taken)
    return flat[np.arange(taken.sum()) + np.repeat(starts[picks] - ends + taken, taken)]


def encode_texts(
    docs: DataFrame, ranks: str, id_column: str = "doc_id", text: str = "text", block_bytes: int = 8 << 20, word_groups: int = 1024
) -> DataFrame:
    """(id, ids) with the token ids (array of int) of every whole text.

    ``ranks`` is the path of a ``.tiktoken`` file that every executor can open.
    A block sends its words in ``word_groups`` rows, dealt by a hash of the word,
    so equal words of all blocks meet. Null and empty texts have no tokens; every
    row gets one row. Rows must come in the same order when a task runs again,
    as those of a stored table do.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))

    def list_words(batches):
        for name, _, texts in _blocks(batches, block_bytes):
            numbers: dict[str, int] = {}
            for content in texts:
                _count_up(numbers, _split(content))
            words = [word.encode() for word in numbers]
            group = np.fromiter(map(crc32, words), np.uint32, len(words)) % word_groups
            order = np.argsort(group, kind="stable")
            filled, starts = np.unique(group[order], return_index=True)
            parts = np.split(order, starts[1:]) if len(order) else []
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([name] * len(parts), pa.int64()),
                    "part": pa.array(filled, pa.int32()),
                    "numbers": pa.array([pack_numbers(np.diff(p, prepend=0)) for p in parts], pa.binary()),
                    # 0xFF is in no UTF-8 text
                    "words": pa.array([zstandard.compress(b"\xff".join([words[i] for i in p.tolist()]), 3) for p in parts], pa.binary()),
                }
            )

    def encode_words(batches):
        encode = encoding(ranks).encode_ordinary
        part, known = None, {}
        for batch in batches:
            sizes, ids = [], []
            for here, packed in zip(batch["part"].to_pylist(), batch["words"].to_pylist()):
                if here != part:  # sorted, so a group's rows follow each other
                    part, known = here, {}
                words = zstandard.decompress(packed).split(b"\xff")
                for word in words:
                    if word not in known:
                        known[word] = encode(word.decode())
                found = [known[word] for word in words]
                sizes.append(pack_numbers(np.fromiter(map(len, found), np.int64, len(found))))
                ids.append(pack_numbers(np.fromiter(chain.from_iterable(found), np.int64)))
            yield pa.RecordBatch.from_pydict({"block": batch["block"], "numbers": batch["numbers"], "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(ids, pa.binary())})

    def number_texts(batches):
        for name, ids, texts in _blocks(batches, block_bytes):
            numbers: dict[str, int] = {}
            packed = []
            for content in texts:
                words = _split(content)
                _count_up(numbers, words)
                packed.append(pack_numbers(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))))
            yield pa.RecordBatch.from_pydict({"block": pa.array([name] * len(ids), pa.int64()), "id": pa.array(ids, id_type), "numbers": pa.array(packed, pa.binary())})

    def put_together(texts: pa.Table, words: pa.Table) -> pa.Table:
        numbers, counts, flat = (
            np.concatenate([np.empty(0, np.int64), *(change(unpack_numbers(x)) for x in words[c].to_pylist())])
            for c, change in (("numbers", np.cumsum), ("sizes", np.asarray), ("ids", np.asarray))
        )
        starts, sizes = np.empty_like(counts), np.empty_like(counts)
        starts[numbers], sizes[numbers] = np.cumsum(counts) - counts, counts
        encoded = [gather_lists(flat, starts, sizes, unpack_numbers(n.as_py())).astype(np.int32) for n in texts["numbers"]]
        offsets = np.concatenate(([0], np.cumsum([len(e) for e in encoded])))
        values = np.concatenate([np.empty(0, np.int32), *encoded])
        return pa.table({"id": texts["id"].combine_chunks(), "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))})

    id_type = to_arrow_type(rows.schema["id"].dataType)
    kind = rows.schema["id"].dataType.simpleString()
    words = (
        rows.mapInArrow(list_words, "block long, part int, numbers binary, words binary")
        .repartition("part").sortWithinPartitions("part")
        .mapInArrow(encode_words, "block long, numbers binary, sizes binary, ids binary")
    )
    texts = rows.mapInArrow(number_texts, f"block long, id {kind}, numbers binary")
    return (
        texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(put_together, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)
    )


@lru_cache(maxsize=2)
def token_table(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in order of id, joined, and where each token starts and how long it is."""
    ranks = read_ranks(path)
    by_id = dict(zip(ranks.values(), ranks))
    tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    sizes = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def decode_ids(ids: np.ndarray, ranks: str) -> bytes:
    """The bytes that token ids stand for."""
    return gather_lists(*token_table(ranks), ids).tobytes()


def decode_texts(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded`` (binary): the bytes that the token ids stand for. Null ids decode to null."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        return pa.array([decode_ids(x.values.to_numpy(), ranks) if x.is_valid else None for x in column], pa.binary())

    return encoded.withColumn("decoded", decode(F.col(ids)))
