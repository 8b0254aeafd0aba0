"""Language identification that also labels spans of mixed-language text.

Every word gets a score for each language from the character sequences it
holds. The script of its letters narrows the languages that may claim it. The
Viterbi algorithm then finds the best labelling of all words of a text, where
each change of language costs a penalty, so single borrowed words don't split a
text but longer passages do.
"""

from __future__ import annotations

import bisect
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tokens import text_chunks

# First code points of the ranges that tell scripts apart; letters between two starts belong to the first.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "ethiopic"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2C60, "latin"), (0x3040, "kana"),
    (0x3400, "han"), (0xA720, "latin"), (0xAC00, "hangul"), (0xF900, "han"), (0xFB50, "arabic"), (0x20000, "han"),
)
_STARTS = [start for start, _ in SCRIPTS]
TABLE_BITS = 16  # character sequences are hashed to this many bits
UNDETERMINED = "und"


def _script(char: str) -> str:
    return SCRIPTS[bisect.bisect(_STARTS, ord(char)) - 1][1]


def _sequence_places(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed places of all 1 to 4 character sequences, and the word each is in."""
    codes = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le"), "<u4").astype(np.uint64)
    edges = np.cumsum(codes == 10)
    key, places, owners = np.zeros(len(codes), np.uint64), [], []
    for n in range(1, 5):
        starts = len(codes) - n + 1
        key = key[:starts] * np.uint64(0x9E3779B97F4A7C15) + codes[n - 1:] + np.uint64(1)
        # A sequence may begin or end with the edge of its word, but not run across one.
        own = codes != 10 if n == 1 else edges[max(0, n - 2):len(codes) - 1] == edges[:starts]
        mixed = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        places.append((mixed >> np.uint64(64 - TABLE_BITS))[own].astype(np.int64))
        owners.append(edges[:starts][own] - 1)
    return np.concatenate(places), np.concatenate(owners)


def _letters(word: bytes) -> str:
    """The lower-case letters and marks of a word, composed."""
    text = unicodedata.normalize("NFC", word.decode()).lower()
    return text if text.isalpha() else "".join(c for c in text if c.isalpha() or unicodedata.combining(c))


class LanguageModel:
    """Log-probabilities of hashed character sequences, and the scripts of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: dict[str, np.ndarray], penalty: float):
        self.languages, self.penalty = languages, penalty
        smooth = counts + 0.5
        self.weights = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)
        # A script belongs to a language that writes at least a hundredth of its letters in it.
        self.allowed = {s: n >= 0.01 * np.maximum(1, sum(scripts.values())) for s, n in scripts.items()}
        self._forget()

    def _forget(self) -> None:
        self.index: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.languages)), np.float32)
        self.letters = np.zeros(0, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        plain = [_letters(w) for w in words]
        places, owners = _sequence_places(plain)
        scores = np.zeros((len(words), len(self.languages)))
        for k in range(len(self.languages)):
            scores[:, k] = np.bincount(owners, self.weights[places, k], len(words))
        scores -= scores.max(axis=1, keepdims=True, initial=-np.inf)
        for i, text in enumerate(plain):
            allowed = self.allowed.get(_script(text[0])) if text else None
            if allowed is not None and allowed.any() and not allowed.all():
                scores[i, ~allowed] -= self.penalty
        first, end = len(self.index), len(self.index) + len(words)
        if end > len(self.scores):  # grow by half at least, so that few words are copied
            more = max(end - len(self.scores), len(self.scores) // 2)
            self.scores = np.concatenate([self.scores, np.zeros((more, len(self.languages)), np.float32)])
            self.letters = np.concatenate([self.letters, np.zeros(more, np.int64)])
        self.index.update(zip(words, range(first, end)))
        self.scores[first:end] = scores
        self.letters[first:end] = [len(t) if t.isalpha() else sum(map(str.isalpha, t)) for t in plain]

    def read(self, texts: list[str | None], most_words: int = 500_000, together: int = 1 << 20) -> list[tuple[np.ndarray, np.ndarray]]:
        """Scores and letter counts of every word of each text.

        The new words of about ``together`` bytes of text are learnt at once.
        """
        parts: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in texts]
        held: list[tuple[int, list[bytes]]] = []
        size = 0

        def settle() -> None:
            words = set().union(*[own for _, own in held])
            new = words.difference(self.index)
            if len(self.index) + len(new) > most_words:
                self._forget()
                new = words
            if new:
                self._learn(sorted(new))
            for number, own in held:
                at = np.fromiter(map(self.index.__getitem__, own), np.int64, len(own))
                parts[number].append((self.scores[at], self.letters[at]))
            held.clear()

        for number, text in enumerate(texts):
            for chunk in text_chunks(text):
                held.append((number, chunk.split()))
                size += len(chunk)
                if size >= together:
                    settle()
                    size = 0
        settle()
        none = np.zeros((0, len(self.languages)), np.float32), np.zeros(0, np.int64)
        return [own[0] if len(own) == 1 else tuple(map(np.concatenate, zip(none, *own))) for own in parts]


def one_language(scores: np.ndarray, penalty: float) -> int | None:
    """The language of the whole text if no switch can pay, else None.

    Leaving the best language for a while costs a penalty at least, and gains at
    most the largest sum that another language has over it in any run of words.
    Never using it saves one penalty, so what others gain over the first and the
    last words together must not exceed a penalty either.
    """
    best = int(np.argmax(scores.sum(axis=0, dtype=np.float64)))
    gain = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)
    low = np.minimum.accumulate(np.vstack([np.zeros(scores.shape[1]), gain[:-1]]), axis=0)
    run = gain - low
    return best if max(run.max(), gain.max() + run[-1].max()) <= penalty else None


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi: the language of every word with the best sum of scores less penalties."""
    if len(scores) and (only := one_language(scores, penalty)) is not None:
        return np.full(len(scores), only)
    total, came_from = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(total)
        switch, at = top - penalty, total.index(top)
        came_from.append([k if t >= switch else at for k, t in enumerate(total)])
        total = [(t if t >= switch else switch) + s for t, s in zip(total, row)]
    labels, at = np.empty(len(scores), np.int64), int(np.argmax(total)) if len(scores) else 0
    for i in range(len(scores) - 1, -1, -1):
        labels[i] = at
        at = came_from[i][at]
    return labels


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          docs_per_language: int = 1000, penalty: float = 15.0) -> LanguageModel:
    """Learn the languages of ``labelled`` from about ``docs_per_language`` documents of each.

    The sample is spread evenly by a hash of the id; languages with fewer
    documents give all. Rows without text or label teach nothing.
    """
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << TABLE_BITS)), {}, penalty)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, docs_per_language / sizes[k])])
    sample = labelled.where(F.xxhash64(id_col, F.lit("language sample")) / F.lit(2.0 ** 64) + 0.5 < share[F.col(lang_col)])
    code = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        scripts: dict[tuple[int, str], int] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = seen.setdefault(code[lang], np.zeros(1 << TABLE_BITS, np.int64))
                for chunk in text_chunks(text):
                    words = [w for w in map(_letters, chunk.split()) if w]
                    for word in words:
                        key = code[lang], _script(word[0])
                        scripts[key] = scripts.get(key, 0) + len(word)
                    if words:
                        own += np.bincount(_sequence_places(words)[0], minlength=1 << TABLE_BITS)
        rows = [(k, "", int(p), int(own[p])) for k, own in seen.items() for p in np.flatnonzero(own)]
        rows += [(k, script, 0, n) for (k, script), n in scripts.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["language", "script", "place", "n"])

    found = sample.select(text_col, lang_col).mapInArrow(
        count, "language bigint, script string, place bigint, n bigint"
    ).groupBy("language", "script", "place").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), 1 << TABLE_BITS))
    own = found[found["script"] == ""]
    counts[own["language"], own["place"]] = own["n"]
    scripts: dict[str, np.ndarray] = {}
    for row in found[found["script"] != ""].itertuples():
        scripts.setdefault(row.script, np.zeros(len(languages)))[row.language] = row.n
    return LanguageModel(languages, counts, scripts, penalty)


def _judged(model: LanguageModel, texts: list[str | None]) -> Iterator[tuple[str, float, list[dict]]]:
    """Language, score and spans of every text."""
    for scores, letters in model.read(texts):
        if not letters.sum() or not model.languages:
            yield UNDETERMINED, 0.0, []
            continue
        labels = best_labels(scores, model.penalty)
        per_language = np.bincount(labels, letters, len(model.languages))
        top = int(np.argmax(per_language))
        sums = scores[labels == top].sum(axis=0, dtype=np.float64)
        first = np.flatnonzero(np.diff(labels, prepend=-1))
        yield (model.languages[top], float(per_language[top] / letters.sum() / np.exp(np.minimum(sums - sums[top], 50)).sum()),
               [{"lang": model.languages[labels[i]], "first_word": int(i), "words": int(j - i)}
                for i, j in zip(first, [*first[1:], len(labels)])])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
             carry: tuple[str, ...] = ()) -> DataFrame:
    """Label every whole text with its languages.

    Returns per row ``id_col``, the ``carry`` columns, ``lang_pred``, ``score``
    and ``spans``: runs of words in one language, as ``lang``, ``first_word`` and
    ``words``. ``lang_pred`` is the language of most letters and ``score`` its share
    of letters times its probability within its own spans. A text that is NULL
    or has no letter is ``und`` with score 0 and no spans. Ties go to the language
    that comes first by name.
    """
    keep = [docs.schema[c] for c in (id_col, *carry)]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                names, sure, spans = zip(*_judged(model, part.column(part.num_columns - 1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names, pa.string()), pa.array(sure, pa.float64()), pa.array(spans, kind)],
                    [*part.schema.names[:-1], "lang_pred", "score", "spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep)
    return docs.select(*[f.name for f in keep], F.col(text_col).alias("_text")).mapInArrow(
        label, f"{fields}, lang_pred string, score double, spans array<struct<lang:string,first_word:bigint,words:bigint>>")


def in_known_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.2, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that have a language with ``least_score``.

    This rejects texts that are NULL, have no letter or belong to no language
    for the larger part.
    """
    place = docs.columns.index(text_col)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield part.filter(pa.array([name != UNDETERMINED and score >= least_score
                                            for name, score, _ in _judged(model, part.column(place).to_pylist())]))

    return docs.mapInArrow(sift, docs.schema)


def fold(id_col: str, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))
