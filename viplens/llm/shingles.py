"""Hashes of words and word shingles, computed over whole Arrow batches."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

# Odd multipliers that spread bits over 64-bit words.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

# Bytes hashed in one go; a longer text is hashed on its own.
PIECE = 1 << 20


def scramble(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that every input bit reaches every output bit."""
    codes = (codes ^ (codes >> np.uint64(31))) * MIX[0]
    codes = (codes ^ (codes >> np.uint64(29))) * MIX[1]
    return codes ^ (codes >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up, down = int(MIX[2]), pow(int(MIX[2]), -1, 1 << 64)
    return tuple(np.cumprod(np.full(length, x, np.uint64)) for x in (up, down))


# A code for each byte: 0 for ASCII white space, A to Z like a to z.
BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64))
BYTE_CODES[65:91] = BYTE_CODES[97:123]
BYTE_CODES[[9, 10, 11, 12, 13, 32]] = 0

# The same, but with 0 for every ASCII character that is no letter or digit.
LETTER_CODES = BYTE_CODES.copy()
LETTER_CODES[[b for b in range(128) if not chr(b).isalnum()]] = 0


def text_bytes(texts: pa.Array) -> tuple:
    """The UTF-8 bytes of all texts, end to end, and where each begins; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, ends - ends[0]


def pieces(texts: pa.Array):
    """Yield runs of whole texts of about a megabyte: their bytes, and where each begins and ends."""
    data, ends = text_bytes(texts)
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + PIECE, "right")) - 1)
        yield data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def words_in(texts: pa.Array, byte_codes: np.ndarray = BYTE_CODES, head: int | None = None):
    """Yield, for runs of texts, their bytes and bounds, and the hash, start and end of each word.

    Words are runs of bytes whose code is not 0; by default all but ASCII white
    space, with A to Z like a to z. With `head`, only so many bytes at the start
    of a word count.
    """
    for data, cuts in pieces(texts):
        codes = byte_codes[data]
        if not len(codes):
            none = np.zeros(0, np.int64)
            yield data, cuts, none.view(np.uint64), none, none
            continue
        inside, cut = codes != 0, np.zeros(len(codes) + 1, bool)
        cut[cuts] = True
        start = np.flatnonzero(inside & (cut[:-1] | np.append(True, ~inside[:-1])))
        end = np.flatnonzero(inside & (cut[1:] | np.append(~inside[1:], True))) + 1
        if head:
            end = np.minimum(end, start + head)
        up, down = _powers(max(PIECE, len(codes)))
        sums = np.append(np.uint64(0), np.cumsum(codes * up[: len(codes)]))
        yield data, cuts, scramble((sums[end] - sums[start]) * down[start]), start, end


def word_hashes(texts: pa.Array, byte_codes: np.ndarray = BYTE_CODES, head: int | None = None):
    """Yield the word hashes of each text in turn; words are those of `words_in`."""
    for _, cuts, words, start, _ in words_in(texts, byte_codes, head):
        yield from np.split(words, np.searchsorted(start, cuts[1:-1]))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `width` words; a shorter text is one shingle."""
    width = min(width, len(words))
    if not width:
        return words
    runs = len(words) - width + 1
    codes = np.full(runs, width, np.uint64)
    for i in range(width):
        codes = scramble(codes * MIX[1] + words[i : i + runs])
    return np.unique(codes)
