"""Rules that tell texts worth keeping from broken ones.

Plain counts find texts that are too short or repeat themselves. Perplexity under
the text's own language finds the rest: junk is far more surprising than the
language's usual text, and generated filler far less. Each language has a band of
its own, taken from all its documents that pass the plain rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.ngram_model import NgramModel, train
from revlens.llm.storage import stored
from revlens.llm.tokens import text_chunks

SYMBOLS = "#*$%&|<>"
_MOST_WORDS = 500_000  # remembered by a task before its memory starts anew


class _Words(dict):
    """A place for every distinct word of one language; ``facts`` has its score, characters and symbols."""

    def __init__(self, model: NgramModel, lang: str):
        super().__init__()
        self.model, self.lang, self.new, self.facts = model, lang, [], np.zeros((0, 3))

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        self.new.append(word.decode())
        return place

    def places(self, text: str | None) -> np.ndarray:
        """The place of every word of a text."""
        parts = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in map(bytes.split, text_chunks(text))]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def learn(self) -> None:
        """Find the facts of all words that are new since the last call."""
        symbols = [sum(map(w.count, SYMBOLS)) if not w.isalnum() else 0 for w in self.new]
        found = [self.model.word_scores(self.lang, self.new), np.fromiter(map(len, self.new), np.int64, len(self.new)), symbols]
        self.facts = np.concatenate([self.facts, np.stack(found, axis=1)])
        self.new = []


def repeated_words(words: np.ndarray, length: int = 3) -> int:
    """How many words lie in runs of ``length`` words that the text has twice or more."""
    if len(words) <= length:
        return 0
    runs = len(words) - length + 1
    _, words = np.unique(words, return_inverse=True)
    distinct, key = int(words.max()) + 1, words[:runs]
    for i in range(1, length):
        if int(key.max()) >= (1 << 62) // distinct:
            _, key = np.unique(key, return_inverse=True)
        key = key * distinct + words[i:i + runs]
    _, run, times = np.unique(key, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[run] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(length):
        covered[again + i] = True
    return int(covered.sum())


def repeated_lines(text: str | None) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """What the rules need to know of every whole text.

    Returns ``id_col``, ``lang``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``surprise``, the logarithm of the perplexity per
    character. NULL texts count as empty; an empty text has a surprise of NULL.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[str, _Words] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                if sum(map(len, memory.values())) > _MOST_WORDS:
                    memory.clear()
                langs, texts = part.column(1).to_pylist(), part.column(2).to_pylist()
                for lang in set(langs).difference(memory):
                    memory[lang] = _Words(model, lang)
                found = [memory[lang].places(text) for lang, text in zip(langs, texts)]
                for lang in set(langs):
                    memory[lang].learn()
                rows, surprise = [], []
                for lang, text, words in zip(langs, texts, found):
                    score, chars, symbols = memory[lang].facts[words].sum(axis=0)
                    rows.append((len(words), int(chars), int(symbols), repeated_lines(text), repeated_words(words)))
                    surprise.append(-score / (chars + len(words)) if len(words) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *[pa.array(x, pa.int64()) for x in zip(*rows)], pa.array(surprise, pa.float64())],
                    [id_col, "lang", *names, "surprise"])

    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col), lang.alias("_lang"), F.col(text_col).alias("_text")).mapInArrow(
        read, f"`{id_col}` {id_type}, lang string, {', '.join(f'{n} bigint' for n in names)}, surprise double")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", least_words: int = 50,
          most_repeated: int = 50, width: float = 1.0, least_spread: float = 0.1) -> DataFrame:
    """Decide for every document whether to keep it.

    Returns the columns of ``measure``, then ``base_failed`` (fewer than
    ``least_words`` words, or over ``most_repeated`` percent of them in repeated runs),
    ``low`` and ``high``, the language's band of ``surprise``, and ``kept``. A band
    reaches from the median of the documents that pass the plain rules to
    ``width`` times the distance of their 5th and 95th percentiles on either side,
    ``least_spread`` at least. Were surprise spread like a bell curve, one text in a thousand
    would lie outside; texts in another language, tables and codes lie further out. NULL
    and the empty language are one. Rows that repeat an id are judged one by one.
    """
    measured = stored(measure(docs, train(docs, text_col, lang_col), id_col, text_col, lang_col), "text-measures")
    judged = measured.withColumn(
        "base_failed", (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    marks = F.percentile_approx("surprise", [0.05, 0.5, 0.95])
    reach = width * F.greatest(F.col("marks")[2] - F.col("marks")[0], F.lit(least_spread))
    bands = (judged.where("NOT base_failed").groupBy("lang").agg(marks.alias("marks"))
             .select("lang", (F.col("marks")[1] - reach).alias("low"), (F.col("marks")[1] + reach).alias("high")))
    return judged.join(bands, "lang", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(False)))
