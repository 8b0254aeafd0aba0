"""Scoring texts with a gated recurrent language model.

A gated recurrent unit reads a text word by word. The next word's probability is
factored: first its class, then the word within the class, so a step costs two
small softmaxes. The model is trained by truncated back-propagation: many tasks
train on text from all over the corpus, and their weights are averaged after each
round. For scoring, the state is carried through whole documents, so the result is
the log-likelihood of the complete text.

Word counts come from all training texts. The most frequent words are the model's
vocabulary; the others share one symbol, whose probability is dealt out among them
in proportion to the smoothed counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.messages import MESSAGE, messages, unpack
from revlens.llm.storage import stored
from revlens.llm.tokens import text_chunks
from revlens.llm.words import word_hash, word_hashes

END = 0  # symbol that closes a text; also what comes before its first word
RARE = 1  # symbol of all words outside the vocabulary


class _Places(dict):
    """A place for every distinct word, and columns with what is known of it."""

    def __init__(self) -> None:
        self.new: list[int] = []
        self.size, self.columns = 0, [np.zeros(1024, kind) for kind in (np.uint64, np.int64, np.int64)]

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        self.new.append(word_hash(word))
        return place

    def keep(self, *values: np.ndarray) -> None:
        end = self.size + len(values[0])
        for i, (column, value) in enumerate(zip(self.columns, values)):
            if end > len(column):
                column = self.columns[i] = np.concatenate([column, np.zeros(end, column.dtype)])
            column[self.size:end] = value
        self.size = end


class Vocabulary:
    """Frequent words by hash, with exact counts of training tokens.

    The most frequent ``symbols`` words get a symbol each, in classes of similar
    frequency. ``total`` counts the training tokens and ``distinct`` their kinds, the
    end of a text included.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, ends: int, total: int, distinct: int, symbols: int):
        self.ends, self.total, self.distinct = ends, total, distinct
        top = np.lexsort((hashes, -counts))[:symbols]
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], counts[order]
        symbol = np.full(len(hashes), RARE, np.int64)
        symbol[top] = np.arange(len(top)) + 2
        self.symbol = symbol[order]
        own = counts[top]
        self.symbol_counts = np.array([ends, max(1, total - ends - own.sum()), *own], np.float64)
        self.width = max(2, int(np.ceil(np.sqrt(len(own) + 2))))  # words in a class
        self.classes = -(-(len(own) + 2) // self.width)
        self.log_all = np.log10(total + distinct + 1)
        known = (ends + 1 + own.sum() + len(own)) / (total + distinct + 1)
        self.log_rare = np.log10(max(1 - known, 1 / (total + distinct + 1)))  # base probability of all words without a symbol

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, symbol and training count of every word of a text, A-Z as a-z.

        Words recur, so each distinct one is looked up once; at a million the
        memory starts anew.
        """
        memory = self.__dict__.setdefault("_memory", _Places())
        parts = []
        for chunk in text_chunks(text):
            if len(memory) > 1_000_000:
                memory = self._memory = _Places()
            words = chunk.lower().split()
            at = np.fromiter(map(memory.__getitem__, words), np.int64, len(words))
            if memory.new:
                hashes = np.array(memory.new, np.uint64)
                memory.new = []
                memory.keep(hashes, *self.find(hashes))
            parts.append([column[at] for column in memory.columns])
        if not parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(map(np.concatenate, zip(*parts)))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and training count of every word; count -1 says that it isn't held here."""
        if not len(self.hashes):
            return np.full(len(words), RARE), np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        held = self.hashes[at] == words
        return np.where(held, self.symbol[at], RARE), np.where(held, self.counts[at], -1)


class Weights(dict):
    """The parameters of the model by name."""

    @classmethod
    def new(cls, vocabulary: Vocabulary, hidden: int, seed: int = 0) -> Weights:
        rng = np.random.default_rng(seed)
        make = lambda *shape: (rng.normal(0, shape[0] ** -0.5, shape)).astype(np.float32)
        size = vocabulary.classes * vocabulary.width
        share = np.full(size, 1e-9)
        share[:len(vocabulary.symbol_counts)] = vocabulary.symbol_counts + 1
        share = (share / share.sum()).reshape(vocabulary.classes, vocabulary.width)
        return cls(
            embed=rng.normal(0, 0.3, (size, hidden)).astype(np.float32), inner=make(hidden, 3 * hidden), gate_bias=np.zeros(3 * hidden, np.float32),
            outer=make(hidden, 3 * hidden), to_class=make(hidden, vocabulary.classes) * 0.1,
            class_bias=np.log(share.sum(axis=1)).astype(np.float32),
            to_word=rng.normal(0, 0.02, (vocabulary.classes, hidden, vocabulary.width)).astype(np.float32),
            word_bias=np.log(share).astype(np.float32))


def _advance(w: Weights, symbols: np.ndarray, state: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each column of ``symbols``; ``keep`` collects what the backward pass needs.

    END empties the state before it is read, so nothing of a text reaches the next.
    Inside, units are rows and texts are columns, so that each gate's numbers lie together.
    """
    rows, hidden = state.shape
    half = np.repeat(np.array([0.5, 1], w["outer"].dtype), [2 * hidden, hidden])[:, None]  # a gate is (1 + tanh(x / 2)) / 2
    outer, inner = w["outer"].T * half, w["inner"].T * half
    drive = inner @ w["embed"][symbols.T].transpose(0, 2, 1)
    drive += w["gate_bias"][:, None] * half
    states = np.empty((symbols.shape[1], hidden, rows), drive.dtype)
    state = state.T
    for x, ended, after in zip(drive, symbols.T == END, states):
        if ended.any():
            state = np.where(ended, np.float32(0), state)
        h = outer @ state
        gates, fresh = x[:2 * hidden], x[2 * hidden:]
        gates += h[:2 * hidden]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        fresh += gates[hidden:] * h[2 * hidden:]
        np.tanh(fresh, out=fresh)
        if keep is not None:
            keep.append((state, x, h[2 * hidden:]))
        np.subtract(fresh, state, out=after)
        after *= gates[:hidden]
        after += state
        state = after
    return states.transpose(0, 2, 1)


def _log_chosen(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log-softmax of one chosen row in each column."""
    logits -= logits.max(axis=0)
    own = logits[chosen, np.arange(len(chosen))]
    return own - np.log(np.exp(logits, out=logits).sum(axis=0))


def _errors(logits: np.ndarray, chosen: np.ndarray, scale: np.float32) -> None:
    """Turn the logits in each column into ``scale`` times the gradient of its loss."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= scale / logits.sum(axis=0)
    logits[chosen, np.arange(len(chosen))] -= scale


def _by_class(symbols: np.ndarray, width: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that puts symbols of a class together, and each class with its start and end there."""
    group = symbols // width
    order = np.argsort(group.astype(np.int32), kind="stable")
    cuts = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
    return order, list(zip(group[order[cuts[:-1]]].tolist(), cuts[:-1].tolist(), cuts[1:].tolist()))


def _log_probability(w: Weights, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log-probability of each target after its state.

    States are taken in parts that fit the processor's cache.
    """
    width, part = w["word_bias"].shape[1], 1024
    order, classes = _by_class(targets, width)
    states, place, found = states[order], targets[order] % width, np.empty(len(targets))
    group = targets[order] // width
    for at in range(0, len(targets), part):
        own = slice(at, at + part)
        found[own] = _log_chosen(w["to_class"].T @ states[own].T + w["class_bias"][:, None], group[own])
    for number, first, end in classes:
        for at in range(first, end, part):
            own = slice(at, min(end, at + part))
            found[own] += _log_chosen(w["to_word"][number].T @ states[own].T + w["word_bias"][number][:, None], place[own])
    back = np.empty_like(found)
    back[order] = found
    return back


def _gradients(w: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[Weights, np.ndarray]:
    """Gradients of the mean loss over one window, back-propagated to its start, and the last state."""
    kept: list = []
    states = _advance(w, inputs, state, kept)
    steps, rows, hidden = states.shape
    width, scale = w["word_bias"].shape[1], np.float32(1 / (steps * rows))
    grad = Weights({k: np.zeros_like(v) for k, v in w.items()})

    def beside(x: np.ndarray) -> np.ndarray:  # all steps' columns in one table
        return x.transpose(1, 0, 2).reshape(x.shape[1], -1)

    order, classes = _by_class(targets.T.reshape(-1), width)
    aim = targets.T.reshape(-1)[order]
    flat = states.reshape(-1, hidden)[order]
    error = w["to_class"].T @ flat.T
    error += w["class_bias"][:, None]
    _errors(error, aim // width, scale)
    grad["to_class"], grad["class_bias"] = flat.T @ error.T, error.sum(axis=1)
    back = error.T @ w["to_class"].T
    error = w["word_bias"][aim // width]
    for group, i, j in classes:
        error[i:j] += flat[i:j] @ w["to_word"][group]
    _errors(error.T, aim % width, scale)
    for group, i, j in classes:
        np.matmul(flat[i:j].T, error[i:j], out=grad["to_word"][group])
        grad["word_bias"][group] = error[i:j].sum(axis=0)
        back[i:j] += error[i:j] @ w["to_word"][group].T
    deltas = np.empty_like(back)
    deltas[order] = back
    deltas = np.ascontiguousarray(deltas.reshape(states.shape).transpose(0, 2, 1))

    before, gates, inner = map(np.stack, zip(*kept))
    update, reset, fresh = gates[:, :hidden], gates[:, hidden:2 * hidden], gates[:, 2 * hidden:]
    to_fresh, stay = update * (1 - fresh * fresh), 1 - update
    drive = np.concatenate([(fresh - before) * update * stay, to_fresh * inner * reset * (1 - reset), to_fresh * reset], axis=1)
    carried = np.zeros((hidden, rows), back.dtype)
    for t, ended in zip(range(steps - 1, -1, -1), inputs.T[::-1] == END):
        delta = deltas[t]
        delta += carried
        own = drive[t].reshape(3, hidden, rows)
        own *= delta
        carried = w["outer"] @ drive[t]
        carried += delta * stay[t]
        if ended.any():
            carried[:, ended] = 0
    grad["outer"] = beside(before) @ beside(drive).T
    drive[:, 2 * hidden:] = deltas * to_fresh
    drive, read = beside(drive), inputs.T.reshape(-1)
    grad["inner"], grad["gate_bias"] = w["embed"][read].T @ drive.T, drive.sum(axis=1)
    order = np.argsort(read, kind="stable")
    first = np.flatnonzero(np.diff(read[order], prepend=-1))
    grad["embed"][read[order[first]]] = np.add.reduceat((drive.T @ w["inner"].T)[order], first)
    return grad, states[-1]


class Trainer:
    """Trains one task's copy of the weights with Adam."""

    def __init__(self, weights: Weights, rate: float):
        self.weights = Weights({k: v.copy() for k, v in weights.items()})
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}
        self.rate, self.steps = rate, 0

    def learn(self, lanes: np.ndarray, window: int) -> None:
        """One pass over parallel lanes of symbols, in windows with the state carried on."""
        state = np.zeros((len(lanes), self.weights["outer"].shape[0]), np.float32)
        for at in range(0, lanes.shape[1] - 1, window):
            part = lanes[:, at:at + window + 1]
            grad, state = _gradients(self.weights, part[:, :-1], part[:, 1:], state)
            self.steps += 1
            size = self.rate * math.sqrt(1 - 0.99 ** self.steps) / (1 - 0.9 ** self.steps)
            for k, whole in grad.items():
                tables = [x.reshape(-1) for x in (whole, self.mean[k], self.square[k], self.weights[k])]
                for first in range(0, whole.size, 1 << 14):  # parts that stay in the processor's cache
                    g, mean, square, own = (x[first:first + (1 << 14)] for x in tables)
                    mean *= 0.9
                    square *= 0.99
                    mean += 0.1 * g
                    g *= g
                    g *= 0.01
                    square += g
                    np.sqrt(square, out=g)
                    g += 1e-8
                    np.divide(mean, g, out=g)
                    g *= size
                    own -= g


def _parts(texts: list[np.ndarray], parts: int) -> np.ndarray:
    """String closed texts together and cut them into equal parts, between words.

    Every word is to be predicted from the one before it, or from END if it is a
    text's first; some parts overlap by one word so that all are equally long.
    """
    line = np.concatenate([[END], *texts])
    words = len(line) - 1
    length = -(-words // parts)
    first = np.arange(parts) * (words - length) // max(1, parts - 1)
    return line[first[:, None] + np.arange(length + 1)]


def _lanes(texts: list[np.ndarray], lanes: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Lay closed texts side by side in lanes of about equal length.

    Returns the symbols of each lane, and each text's lane and start. Lanes begin
    with END, which stands before every first word.
    """
    ends, places = np.ones(min(lanes, max(1, len(texts))), np.int64), [(0, 0)] * len(texts)
    for i in np.argsort([-len(t) for t in texts], kind="stable").tolist():
        lane = int(np.argmin(ends))
        places[i] = lane, int(ends[lane])
        ends[lane] += len(texts[i])
    symbols = np.full((len(ends), ends.max()), END, np.int64)
    for (lane, at), text in zip(places, texts):
        symbols[lane, at:at + len(text)] = text
    return symbols, places


def _score_texts(w: Weights, texts: list[np.ndarray], lanes: int = 256, window: int = 128) -> np.ndarray:
    """Log10-probability of every closed text, each read from an empty state."""
    symbols, places = _lanes(texts, lanes)
    state = np.zeros((len(symbols), w["outer"].shape[0]), np.float32)
    found, ends = np.zeros(symbols.shape), np.zeros(len(symbols), np.int64)
    for (lane, at), text in zip(places, texts):
        ends[lane] = max(ends[lane], at + len(text))
    for at in range(0, symbols.shape[1] - 1, window):
        live = np.flatnonzero(ends > at + 1)  # one long text doesn't keep the other lanes at work
        part = symbols[live, at:at + window + 1]
        states = _advance(w, part[:, :-1], state[live])
        state[live] = states[-1]
        log = _log_probability(w, states.reshape(-1, states.shape[2]), part[:, 1:].T.reshape(-1))
        found[live, at + 1:at + part.shape[1]] = log.reshape(len(states), -1).T
    total = np.cumsum(found, axis=1)
    return np.array([total[lane, at + len(t) - 1] - total[lane, at - 1] for (lane, at), t in zip(places, texts)]) / np.log(10)


def learn_vocabulary(training: DataFrame, cover: float = 0.7, least_symbols: int = 4096, share: float = 1e-6) -> Vocabulary:
    """Count all words of the training texts and keep those that make up ``share`` of them.

    There are at most ``1 / share`` such words in a corpus of any size. The most
    frequent ones get symbols: as many as make up ``cover`` of the text together, and
    ``least_symbols`` at least.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                texts = batch.column(0).slice(at, 4096).to_pylist()
                found, times = np.unique(np.concatenate([word_hashes(t, lower=True) for t in texts]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["word", "times"])

    counts = stored(training.select("text").mapInArrow(count, "word bigint, times bigint").groupBy("word").agg(F.sum("times").alias("times")), "word-counts")
    words, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    ends = training.count()
    found = counts.where(F.col("times") >= share * (words + ends)).toPandas()
    covered = np.cumsum(np.sort(found["times"].to_numpy(np.int64))[::-1])
    symbols = max(least_symbols, int(np.searchsorted(covered, cover * words)) + 1)
    return Vocabulary(found["word"].to_numpy(np.int64).view(np.uint64), found["times"].to_numpy(np.int64), ends,
                      int(words) + ends, distinct + (ends > 0), symbols)


def train(training: DataFrame, vocabulary: Vocabulary, hidden: int = 32, rounds: int = 3, window: int = 32,
          rate: float = 0.01) -> Weights:
    """Train on all training texts, in rounds that average all tasks' weights.

    Every round reads every text whole, with its end. Weights are summed in 16
    pieces, so the driver gets a single set.
    """
    weights = Weights.new(vocabulary, hidden)
    shapes = {k: v.shape for k, v in weights.items()}

    def flat(w: Weights) -> np.ndarray:
        return np.concatenate([w[k].reshape(-1) for k in shapes])

    for number in range(rounds):
        def learn(batches: Iterator[pa.RecordBatch], start: Weights = weights, number: int = number) -> Iterator[pa.RecordBatch]:
            trainer, held, size, seen = Trainer(start, rate / (1 + number)), [], 0, 0
            for batch in batches:
                for text in batch.column(0):
                    held.append(np.append(vocabulary.read(text.as_py())[1], END))
                    size += len(held[-1])
                    if size >= 1 << 17:
                        trainer.learn(_parts(held, 64), window)
                        held, size, seen = [], 0, seen + size
            if size:  # fewer parts for little text, so that it still gives some steps
                trainer.learn(_parts(held, min(64, 1 + size // (16 * window))), window)
            if seen + size:
                pieces = np.array_split((flat(trainer.weights) * np.float32(seen + size)).astype("<f4"), 16)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(16), pa.int32()), pa.array([seen + size] * 16), pa.array([p.tobytes() for p in pieces], pa.binary())],
                    ["piece", "words", "sums"])

        def add(group: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x.as_py(), "<f4").astype(np.float64) for x in group["sums"])
            return pa.table({"piece": group["piece"][:1], "words": [sum(group["words"].to_pylist())], "sums": pa.array([total.tobytes()], pa.binary())})

        sums = (training.select("text").mapInArrow(learn, "piece int, words bigint, sums binary")
                .groupBy("piece").applyInArrow(add, "piece int, words bigint, sums binary").collect())
        if not sums:
            break
        mean = np.concatenate([np.frombuffer(x["sums"]) / x["words"] for x in sorted(sums, key=lambda x: x["piece"])])
        cuts = np.cumsum([int(np.prod(s)) for s in shapes.values()])[:-1]
        weights = Weights({k: p.reshape(s).astype(np.float32) for (k, s), p in zip(shapes.items(), np.split(mean, cuts))})
    return weights


def _rare_words(scored: DataFrame) -> DataFrame:
    """Per document, over its ``rare`` words: ``known`` ones and the sum of log10(count + 1).

    ``rare`` has the hashes of words that the vocabulary doesn't hold; the lowest bit
    says whether a training text has them. All places of such a word go to one
    task, which counts those in training texts. A word has few places, as
    frequent ones are held.
    """
    owners = 4 * int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                ids, rare = batch.slice(at, 2048).columns
                keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in rare]
                doc, key = np.repeat(ids.to_numpy(), [len(k) for k in keys]), np.concatenate(keys)
                yield from messages(doc, key, ((key >> np.uint64(33)) % np.uint64(owners)).astype(np.int64))

    def look_up(group: pa.Table) -> pa.Table:
        doc, key = unpack(group, np.uint64)
        _, place = np.unique(key >> np.uint64(1), return_inverse=True)
        count = np.bincount(place, key & np.uint64(1))[place]
        ids, own = np.unique(doc, return_inverse=True)
        return pa.table({"id": ids, "known": np.bincount(own, count > 0).astype(np.int64), "logs": np.bincount(own, np.log10(count + 1))})

    return (scored.select("id", "rare").mapInArrow(send, MESSAGE).groupBy("owner")
            .applyInArrow(look_up, "id bigint, known bigint, logs double")
            .groupBy("id").agg(F.sum("known").alias("known"), F.sum("logs").alias("logs")))


def score_documents(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Learn from the rows where ``learn_from`` holds, and score every whole text.

    Words lie between ASCII white space, A-Z as a-z; an end closes every text and
    counts as a token, so a NULL or empty text has one. Returns one row per input
    row: ``id_col`` (a unique bigint), ``n_tokens``, ``n_known`` (tokens that training
    texts hold), ``train_tokens``, ``base_score`` (log10-probability by smoothed token
    counts) and ``score`` (log10-probability by the recurrent model). ``options`` go to
    ``train``.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learnt"))
    vocabulary = learn_vocabulary(texts.where("learnt"))
    weights = train(texts.where("learnt"), vocabulary, **options)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, closed, sums = [], [], []

        def flush() -> pa.RecordBatch:
            by_model = _score_texts(weights, closed)
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, zip(*sums)), pa.array(by_model)],
                                              ["id", "tokens", "known", "without", "logs", "rare_logs", "rare", "model"])

        for batch in batches:
            for doc, text, learnt in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                words, symbols, counts = vocabulary.read(text.as_py())
                rare = words[counts < 0] & ~np.uint64(1) | np.uint64(learnt)
                logs = np.log10(np.maximum(counts, 0) + 1)
                ids.append(doc)
                closed.append(np.append(symbols, END))
                sums.append((len(symbols) + 1, int((counts > 0).sum()) + (vocabulary.ends > 0), int((symbols == RARE).sum()),
                             float(logs.sum() + np.log10(vocabulary.ends + 1)), float(logs[symbols == RARE].sum()), rare.tobytes()))
                if len(closed) >= 4096:
                    yield flush()
                    ids, closed, sums = [], [], []
        if ids:
            yield flush()

    scored = stored(texts.select("id", "text", "learnt").mapInArrow(
        score, "id bigint, tokens bigint, known bigint, without bigint, logs double, rare_logs double, rare binary, model double"), "text-scores")
    rare = F.coalesce(F.col("r.logs"), F.lit(0.0))
    return scored.alias("s").join(_rare_words(scored).alias("r"), "id", "left").select(
        F.col("id").alias(id_col), F.col("tokens").alias("n_tokens"), (F.col("s.known") + F.coalesce("r.known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        (F.col("s.logs") + rare - F.col("tokens") * float(vocabulary.log_all)).alias("base_score"),
        (F.col("model") + F.col("rare_logs") + rare - F.col("without") * float(vocabulary.log_all + vocabulary.log_rare)).alias("score"))
