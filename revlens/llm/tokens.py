"""Token ids of whole texts, one Arrow batch at a time."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain, compress

import numpy as np

_GAP = re.compile(rb"[ \t\n\x0b\x0c\r]")


def text_chunks(text: str | None, size: int = 1 << 22) -> Iterator[bytes]:
    """UTF-8 slices of about ``size`` bytes that end at white space."""
    data = (text or "").encode()
    start = 0
    while start < len(data):
        gap = _GAP.search(data, start + size)
        end = gap.start() if gap else len(data)
        yield data[start:end]
        start = end


@functools.lru_cache(maxsize=1)
def word_memory(make: Callable, *args):
    """What this Python process remembers of words, kept from task to task.

    Spark reuses its Python processes, so each holds one such memory only: that of
    the operator at work. The next operator's takes its place.
    """
    return make(*args)


class WordEncoder(dict):
    """Encodes texts word by word with a tokenizer that never joins words.

    Words recur, so each distinct one is encoded once and its ids are looked
    up afterwards. Beyond ``most_words`` remembered words, only those stay that
    several texts had, half of ``most_words`` at most.
    """

    def __init__(self, path: str, most_words: int = 700_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        self.sizes = self._sizes()
        self.new: list[bytes] = []  # words with a place, but no ids yet
        self.starts = np.zeros(1, np.int64)  # of each word's ids, with the end of the last
        self.ids = np.zeros(0, np.uint32)
        self.texts = np.zeros(0, np.int32)  # that had each word; older ones count less

    def _forget(self) -> None:
        """Drop the words that one text had, and the rarest others if they are too many."""
        often = np.argsort(-self.texts, kind="stable")[:self.most_words // 2]
        kept = np.sort(often[self.texts[often] > 1])
        stay = np.zeros(len(self), bool)
        stay[kept] = True
        words = list(compress(self, stay.tolist()))
        lengths, self.ids = np.diff(self.starts)[kept], self._ids_at(kept)
        self.starts, self.texts = np.append(0, np.cumsum(lengths)), self.texts[kept] // 2
        self.clear()
        self.update(zip(words, range(len(words))))

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        self.new.append(word)
        return place

    def _sizes(self) -> np.ndarray | None:
        """How many characters each id stands for, if every ASCII character is kept as one."""
        size = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        ending = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        for token, i in self.tokenizer.get_vocab().items():
            size[i] = len(token.removesuffix(ending))
        alone = self.tokenizer.encode_batch_fast([chr(c) for c in range(128) if bytes([c]).split()], add_special_tokens=False)
        return size if all(size[e.ids].sum() == 1 for e in alone) else None

    def _word_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids.

        A call of the tokenizer costs as much as a word, so 64 words share one. How
        many characters an id stands for tells whose it is. For words beyond ASCII only
        the tokenizer knows that, and finding out takes it longer.
        """
        plain = np.fromiter(map(bytes.isascii, words), bool, len(words)) & (self.sizes is not None)
        owners, found = [], []
        for at_once, kind in ((self.tokenizer.encode_batch_fast, plain), (self.tokenizer.encode_batch, ~plain)):
            number = np.flatnonzero(kind)
            own = [words[i].decode() for i in number]
            lines = [" ".join(own[at:at + 64]) for at in range(0, len(own), 64)]
            coded = at_once(lines, add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable(e.ids for e in coded), np.uint32)
            ends = np.cumsum(np.fromiter(map(len, own), np.int64, len(own)))
            if kind is plain:
                last = np.cumsum(self.sizes[ids]) if len(ids) else ids
            else:
                first = np.cumsum([0, *(len(line) + 1 for line in lines)])
                last = np.fromiter((start for e in coded for start, _ in e.offsets), np.int64, len(ids)) + 1
                last += np.repeat(first[:-1], [len(e) for e in coded])
                ends += np.arange(len(own))  # and the spaces between
            owners.append(number[np.searchsorted(ends, last)])
            found.append(ids)
        owner = np.concatenate(owners)
        return np.bincount(owner, minlength=len(words)), np.concatenate(found)[np.argsort(owner, kind="stable")]

    def _learn(self) -> None:
        lengths, ids = [], []
        for at in range(0, len(self.new), 4096):  # what the tokenizer returns takes far more memory than the ids
            for known, more in zip((lengths, ids), self._word_ids(self.new[at:at + 4096])):
                known.append(more)
        self.new = []
        if ids:
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(lengths))])
            self.ids = np.concatenate([self.ids, *ids])
            self.texts = np.pad(self.texts, (0, len(self) - len(self.texts)))

    def _ids_at(self, places: np.ndarray) -> np.ndarray:
        first = self.starts[places]
        lengths = self.starts[places + 1] - first
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(first - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]

    def encode_all(self, texts: list[str | None], end_id: int | None = None, together: int = 1 << 22) -> list[np.ndarray]:
        """All ids of each text (NULL: empty), then ``end_id`` if given.

        The new words of about ``together`` bytes of text are encoded at once.
        """
        parts: list[list[np.ndarray]] = [[] for _ in texts]
        held: list[tuple[int, np.ndarray]] = []
        size = 0

        def settle() -> None:
            self._learn()
            for number, places in held:
                parts[number].append(self._ids_at(places))
                self.texts[places] += 1
            held.clear()
            if len(self) > self.most_words:
                self._forget()

        for number, text in enumerate(texts):
            for chunk in text_chunks(text):
                words = chunk.split()
                held.append((number, np.fromiter(map(self.__getitem__, words), np.int64, len(words))))
                size += len(chunk)
                if size >= together:
                    settle()
                    size = 0
        settle()
        end = [] if end_id is None else [np.array([end_id], np.uint32)]
        return [np.concatenate([np.zeros(0, np.uint32), *own, *end]) for own in parts]


def word_encoder(path: str, most_words: int = 700_000) -> WordEncoder:
    """The encoder of this Python process."""
    return word_memory(WordEncoder, path, most_words)
