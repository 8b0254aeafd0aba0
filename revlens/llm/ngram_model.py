"""Modified Kneser-Ney models of the letters in words, one for each language.

Spark counts which character follows which in all words of all documents. A
character's probability comes from the four before it, back to the space that
begins its word, and is mixed with estimates from ever shorter contexts. Those rest
on the number of different characters that a sequence follows, not on its frequency.

The model is a sorted array of hashed sequences with a share and a back-off weight
each. It leaves out sequences rarer than one in ``most`` of their length, and
their probability goes to the shorter context. So it has at most ``most`` sequences
of each length, whatever the size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import stored
from revlens.llm.tokens import text_chunks
from revlens.llm.words import word_hash

ORDER = 5
ANY_CHARACTER = 1 / 0x110000  # what is left for a character never seen: all code points alike
_WORDS_AT_ONCE = 300_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _longer(keys: np.ndarray, characters: np.ndarray) -> np.ndarray:
    """Hashes of sequences with one more character."""
    keys = (keys ^ characters) * _STEP
    return keys ^ (keys >> np.uint64(29))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sequences that end in each character of the words, up to ORDER long."""
    words: dict[str, Counter] = {}

    def sequences() -> Iterator[pa.RecordBatch]:
        for lang, counts in words.items():
            found: Counter = Counter()
            for word, n in counts.items():
                text = f" {word.decode().lower()} "
                for end in range(2, len(text) + 1):
                    found[text[max(0, end - ORDER):end]] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                ["lang", "sequence", "n"])
        words.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = words.setdefault(lang, Counter())
            for chunk in text_chunks(text):
                own.update(chunk.split())
                if sum(map(len, words.values())) > _WORDS_AT_ONCE:
                    yield from sequences()
                    own = words.setdefault(lang, Counter())
    yield from sequences()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = np.array([word_hash(lang.encode()) for lang in batch.column(0).to_pylist()], np.uint64)
        texts = batch.column(1).to_pylist()
        for i in range(ORDER):
            own = np.array([n for n, t in enumerate(texts) if len(t) > i], np.int64)
            keys[own] = _longer(keys[own], np.array([ord(texts[n][i]) for n in own], np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(2), batch.column(3)], ["key", "share", "rest"])


class NgramModel:
    """Log-probabilities of words under each language's model."""

    def __init__(self, keys: np.ndarray, share: np.ndarray, rest: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.share, self.rest = keys[order], share[order].astype(np.float32), rest[order].astype(np.float32)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Share of each sequence, and what it leaves to shorter ones as a context."""
        if not len(self.keys):
            return np.zeros(len(keys)), np.ones(len(keys))
        keys, back = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        held = self.keys[at] == keys
        return np.where(held, self.share[at], 0)[back], np.where(held, self.rest[at], 1)[back]

    def word_scores(self, lang: str, words: list[str]) -> np.ndarray:
        """The natural log-probability of each word's characters and the space after them."""
        if not words:
            return np.zeros(0)
        texts = [f" {w.lower()} " for w in words]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        place = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        keys = np.full(len(codes) + 1, word_hash(lang.encode()), np.uint64)
        chance, rest = np.full(len(codes), ANY_CHARACTER), self._find(keys[:1])[1].repeat(len(codes) + 1)
        for n in range(1, ORDER + 1):
            keys = _longer(keys[:len(codes) - n + 1], codes[n - 1:])
            share, left = self._find(keys)
            ends = np.flatnonzero(place >= max(1, n - 1))  # characters with n - 1 before them in their word
            chance[ends] = share[ends - n + 1] + rest[ends - n + 1] * chance[ends]
            rest = left
        chance[place == 0] = 1
        return np.add.reduceat(np.log(chance), np.cumsum(lengths) - lengths)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = 1 << 19) -> NgramModel:
    """Learn the words of every whole text. NULL and the empty language are one; NULL texts teach nothing."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")), text_col)
    seen = stored(texts.mapInArrow(_count, "lang string, sequence string, n bigint")
                  .groupBy("lang", "sequence").agg(F.sum("n").alias("n")), "sequences")
    level = seen.where(F.length("sequence") == ORDER)
    levels = [level]
    for length in range(ORDER - 1, 0, -1):
        follows = level.groupBy("lang", F.expr("substring(sequence, 2)").alias("sequence")).agg(F.count("*").alias("n"))
        # Sequences that begin a word follow nothing, so their frequency counts.
        level = stored(seen.where(F.length("sequence") == length).unionByName(follows), "sequences")
        levels.append(level)
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    counts = counts.withColumn("length", F.length("sequence"))

    of = [F.coalesce(F.count_if(F.col("n") == i), F.lit(0)).alias(f"n{i}") for i in (1, 2, 3, 4)]
    base = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    least = [F.when((F.col(f"n{i}") > 0) & (F.col("n1") > 0), F.greatest(F.lit(0.0), i - (i + 1) * base * F.col(f"n{i + 1}") / F.col(f"n{i}")))
             .otherwise(i / 2).alias(f"less{i}") for i in (1, 2, 3)]
    discounts = (counts.groupBy("lang", "length").agg(*of, F.sum("n").alias("own"))
                 .select("lang", "length", *least, F.sum("own").over(Window.partitionBy("length")).alias("all")))
    less = F.when(F.col("n") == 1, F.col("less1")).when(F.col("n") == 2, F.col("less2")).otherwise(F.col("less3"))
    context = F.expr("substring(sequence, 1, length - 1)")
    shares = (counts.join(discounts, ["lang", "length"]).withColumn("context", context)
              .withColumn("share", (F.col("n") - less) / F.sum("n").over(Window.partitionBy("lang", "length", "context")))
              .where(F.col("n") * most >= F.col("all")))
    kept = shares.select("lang", "sequence", "share", F.lit(None).cast("double").alias("rest")).unionByName(
        shares.groupBy("lang", F.col("context").alias("sequence")).agg((1 - F.sum("share")).alias("rest")).withColumn("share", F.lit(None).cast("double")))
    table = (kept.groupBy("lang", "sequence").agg(F.coalesce(F.max("share"), F.lit(0.0)).alias("share"), F.coalesce(F.max("rest"), F.lit(1.0)).alias("rest"))
             .mapInArrow(_keys, "key bigint, share double, rest double").toArrow())
    return NgramModel(table["key"].to_numpy().view(np.uint64), table["share"].to_numpy(), table["rest"].to_numpy())
