"""SHA-256 over many messages at once, with hash states that can be stored.

The standard library hides the state of a hash between two updates. Here a state
is eight 32-bit numbers, so it can be kept in a table and resumed by another task.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

_PRIMES = [p for p in range(2, 312) if all(p % q for q in range(2, isqrt(p) + 1))]
# The first 32 bits behind the point of the roots of the first primes: square roots start a hash, cube roots its steps.
START = np.array([isqrt(p << 64) & 0xFFFFFFFF for p in _PRIMES[:8]], np.uint32)
_STEPS = np.array([int(p ** (1 / 3) * 2 ** 32) & 0xFFFFFFFF for p in _PRIMES], np.uint32)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return x >> np.uint32(by) | x << np.uint32(32 - by)


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The states (n x 8) after one more block (n x 16 big-endian words) of each message."""
    words = list(np.ascontiguousarray(blocks.T))
    for i in range(16, 64):
        a, b = words[i - 15], words[i - 2]
        words.append(words[i - 16] + (_turn(a, 7) ^ _turn(a, 18) ^ a >> np.uint32(3))
                     + words[i - 7] + (_turn(b, 17) ^ _turn(b, 19) ^ b >> np.uint32(10)))
    a, b, c, d, e, f, g, h = first = list(np.ascontiguousarray(states.T))
    for step, word in zip(_STEPS, words):
        t = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + (g ^ (e & (f ^ g))) + step + word
        u = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = t + u, a, b, c, d + t, e, f, g
    return np.stack([x + y for x, y in zip(first, (a, b, c, d, e, f, g, h))], axis=1)


def finish(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Digests (n x 8 words) of messages that ended after ``blocks`` whole blocks each."""
    padding = np.zeros((len(states), 16), np.uint32)
    padding[:, 0] = 1 << 31
    padding[:, 15] = blocks * 512
    return absorb(states, padding)


def as_hex(digests: np.ndarray) -> np.ndarray:
    """The 64 hexadecimal digits of each digest, as one block: what a parent hashes of a child."""
    data = np.ascontiguousarray(digests, ">u4").view(np.uint8).reshape(len(digests), 32)
    digits = np.empty((len(digests), 64), np.uint8)
    digits[:, 0::2], digits[:, 1::2] = _HEX[data >> 4], _HEX[data & 15]
    return digits.view(">u4").astype(np.uint32)
