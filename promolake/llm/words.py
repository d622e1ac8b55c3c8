"""Hash the words and word shingles of many texts at once.

All hashes are 64-bit numbers that depend on the content alone, so equal words have
equal hashes in every task and every run.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
#: ASCII white space: blank and \t \n \v \f \r.
SPACES = (9, 10, 11, 12, 13, 32)
#: Bytes of a word made of letters and digits; every byte of a non-ASCII character counts as a letter.
LETTERS = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
#: Bytes of a word that ends only at white space.
NOT_SPACE = np.array([b not in SPACES for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that each bit depends on all bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def numbers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix((np.arange(1, n + 1, dtype=U64) + U64(seed << 32)) * U64(0x9E3779B97F4A7C15)) | U64(1)


BYTE_CODES = numbers(256, 1)
STEP = U64(0x9E6C63D0876A9A35)
SHINGLE_STEPS = numbers(64, 2)


def powers(n: int, base: np.uint64 = STEP) -> np.ndarray:
    """``base`` to the power 0, 1, ... n - 1, modulo 2 to the 64."""
    out = np.full(max(n, 1), base, U64)
    out[0] = 1
    return np.multiply.accumulate(out)


def hash_words(texts: list[bytes], word_bytes: np.ndarray = LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
    inside = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, U64), counts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    codes = BYTE_CODES[data[inside]] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(codes, first)), counts


def hash_shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and their number for each text.

    A shorter text has one shingle of all its words; a text without words has none.
    """
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), U64)
    for j in range(width):
        part = words[j:] * SHINGLE_STEPS[j]
        part[at[: len(part)] + j >= ends[: len(part)]] = 0
        total[: len(part)] += part
    whole = at + width <= ends
    short = (counts > 0) & (counts < width)
    whole[(np.cumsum(counts) - counts)[short]] = True
    return mix(total[whole]), np.where(short, 1, np.maximum(counts - width + 1, 0))


def lower_bytes(text: bytes) -> bytes:
    """The text in lower case."""
    return text.lower() if text.isascii() else text.decode().lower().encode()


def text_shingles(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingles of each text: runs of ``width`` lower-cased words without punctuation."""
    hashes, counts = hash_shingles(*hash_words([lower_bytes(t) for t in texts]), width)
    return [np.unique(x) for x in np.split(hashes, np.cumsum(counts)[:-1])] if len(texts) else []
