"""Language identification with one Bloom filter per language, stored bit-sliced.

Each language keeps the character n-grams that are typical of it. The filters
of 64 languages share their slots: a slot is one integer with a bit for each of
them, so looking up an n-gram once says which of them hold it. A text's
language is the one that holds the largest share of its n-grams, after taking
out the share that its filter would match by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_STRIP = 1 << 20
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def text_grams(text: str, size: int) -> np.ndarray:
    """Hashes (uint64) of all n-grams of ``size`` characters of the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4").astype(np.uint64)
    n = len(codes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    grams = reduce(lambda acc, i: acc * np.uint64(_MIX[0]) + codes[i : i + n], range(size), np.zeros(n, np.uint64))
    grams ^= grams >> np.uint64(32)
    return grams * np.uint64(_MIX[1])


def _slots(grams: np.ndarray, probes: int, bits: int) -> list[np.ndarray]:
    """The filter slots of each n-gram, one array per probe."""
    step = (grams * np.uint64(_MIX[2])) | np.uint64(1)
    return [((grams + np.uint64(i) * step) >> np.uint64(64 - bits)).astype(np.int64) for i in range(probes)]


def _masks(profiles: list[np.ndarray], probes: int, slot_bits: int) -> np.ndarray:
    """One integer a slot, with bit ``i`` set where the ``i``-th of up to 64 profiles holds an n-gram."""
    width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if len(profiles) <= 8 * np.dtype(t).itemsize)
    slots = np.zeros(1 << slot_bits, width)
    for i, grams in enumerate(profiles):
        for at in _slots(grams, probes, slot_bits):
            slots[at] |= width(1 << i)
    return slots


@dataclass
class LanguageFilters:
    """Bit-sliced filters of all languages, listed from most to least common, with one array of slots per 64 languages."""

    languages: list[str]
    slots: list[np.ndarray]
    gram_size: int
    probes: int

    @classmethod
    def build(cls, profiles: dict[str, np.ndarray], gram_size: int, probes: int = 3, slot_bits: int = 20) -> LanguageFilters:
        grams = list(profiles.values())
        return cls(list(profiles), [_masks(grams[i : i + 64], probes, slot_bits) for i in range(0, len(grams), 64)], gram_size, probes)

    def _count(self, masks: list[np.ndarray]) -> np.ndarray:
        """How many masks have each language's bit."""
        return np.array([np.count_nonzero(masks[i // 64] & masks[i // 64].dtype.type(1 << i % 64)) for i in range(len(self.languages))])

    def chance(self) -> np.ndarray:
        """Share of unknown n-grams that each language's filter matches."""
        return (self._count(self.slots) / max(map(len, self.slots), default=1)) ** self.probes

    def predict(self, text: str | None, chance: np.ndarray) -> tuple[str, float]:
        """(language, score from 0 to 1); a text without a letter is undetermined."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNDETERMINED, 0.0
        held, total, bits = np.zeros(len(self.languages)), 0, len(self.slots[0]).bit_length() - 1
        for at in range(0, len(text), _STRIP):
            grams = text_grams(text[at : at + _STRIP + self.gram_size - 1], self.gram_size)
            places = _slots(grams, self.probes, bits)
            held += self._count([reduce(np.bitwise_and, (slots[p] for p in places)) for slots in self.slots])
            total += len(grams)
        share = np.clip((held / max(total, 1) - chance) / (1 - chance), 0, None)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best] / share.sum()) if share[best] > 0 else 0.0


def learn_filters(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    gram_size: int = 4,
    sample_rows: int = 2_000,
    grams_per_language: int = 20_000,
) -> LanguageFilters:
    """Learn the filters from labelled texts.

    A language learns from about ``sample_rows`` of its texts (all, if fewer),
    chosen by a hash of the text; rows without label or text are left out. It
    keeps its ``grams_per_language`` most frequent n-grams among those that no
    other language uses more than twice as often. These two numbers bound what
    the driver holds.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageFilters.build({}, gram_size)
    order = sorted(sizes, key=lambda x: (-sizes[x], x))
    part = F.create_map(*(F.lit(v) for x in order for v in (x, min(1.0, sample_rows / sizes[x]))))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / F.lit(1e6)

    def count_grams(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for name, texts in frame.groupby("lang")["text"]:
                grams = np.concatenate([text_grams(t[i : i + _STRIP], gram_size) for t in texts for i in range(0, len(t), _STRIP)] or [np.empty(0, np.uint64)])
                values, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(values), pa.string()), "gram": values.view(np.int64), "n": n.astype(np.int64)})

    counts = (
        known.where(drawn < part[F.col("lang")])
        .mapInArrow(count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    typical = counts.withColumn("rate", rate).withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where("rate * 2 >= most")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = typical.withColumn("rank", rank).where(F.col("rank") <= grams_per_language).select("lang", "gram").toPandas()
    return LanguageFilters.build({x: kept.loc[kept["lang"] == x, "gram"].to_numpy(np.int64).view(np.uint64) for x in order}, gram_size)


def identify_language(text: str, filters: LanguageFilters) -> Column:
    """Struct (lang, score) of a text column: ``und`` for null texts and texts without a letter.

    A text whose n-grams no language knows gets the most common language with
    score 0. Whole texts count, however long.
    """
    chance = filters.chance()

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.predict(t, chance) for t in texts], columns=["lang", "score"])

    return predict(F.col(text))
