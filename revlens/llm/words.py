"""Words of texts as 64-bit hashes, and hashes of word runs."""

from __future__ import annotations

import hashlib

import numpy as np

from revlens.llm.tokens import text_chunks, word_memory

_MOST_WORDS = 700_000  # remembered by a process before its memory starts anew
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MOST_WORDS:
            self.clear()
        value = self[word] = word_hash(word)
        return value


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """A hash for every word between ASCII white space; ``lower`` folds A-Z first."""
    parts, hashes = [], word_memory(_Hashes)
    for chunk in text_chunks(text):
        words = (chunk.lower() if lower else chunk).split()
        parts.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def run_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash for every run of ``length`` neighbouring words, in order."""
    runs = max(0, len(words) - length + 1)
    key = np.full(runs, seed, np.uint64)
    for i in range(length):
        key = (key ^ words[i:i + runs]) * _STEP
        key ^= key >> np.uint64(31)
    key *= _MIX
    return key ^ (key >> np.uint64(29))
