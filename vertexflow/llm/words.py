"""Words and word n-grams of UTF-8 text as 64-bit hashes, for whole Arrow batches at a time.

A word is a run of bytes other than space and the control characters 0x09-0x0D,
with A-Z lower-cased. Hashes are computed by numpy over a few megabytes of text
at once, so memory stays bounded however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_SEPARATORS = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    with np.errstate(over="ignore"):
        return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(2 * seed + 1)) | np.uint64(1)


def byte_codes() -> np.ndarray:
    """A 64-bit code per byte, equal for both cases of A-Z; separators have code 0."""
    codes = odd_constants(256, 7)
    codes[range(ord("A"), ord("Z") + 1)] = codes[range(ord("a"), ord("z") + 1)]
    codes[_SEPARATORS] = 0
    return codes


_CODES = byte_codes()
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, dtype=np.uint64)


def base_powers(n: int) -> np.ndarray:
    """At least the first ``n`` powers of the hash's base."""
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(max(n, 4096), _BASE, dtype=np.uint64)], dtype=np.uint64)
    return _powers


def hash_words(
    data: np.ndarray, text_starts: np.ndarray, byte_code: np.ndarray = _CODES
) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word in ``data``; no word runs over a text's start."""
    codes = byte_code[data]
    in_word = codes != 0
    first = in_word.copy()
    first[1:] &= ~in_word[:-1]
    text_starts = text_starts[text_starts < len(data)]
    first[text_starts] = in_word[text_starts]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = codes[starts[0] :] * base_powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), starts


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets into them, without a copy."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets.astype(np.int64)


def batches_of_bytes(texts: pa.Array, byte_code: np.ndarray = _CODES) -> Iterator[
    tuple[int, np.ndarray, np.ndarray, bool]
]:
    """Yield ``(first_row, data, ends, more)``: the bytes of consecutive texts, and where each ends.

    A text longer than a chunk comes in several pieces, cut only at separators;
    ``more`` says that the next piece goes on with the same text.
    """
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, row + 1), len(texts))
        part = data[offsets[row] : offsets[last]]
        if len(part) <= CHUNK_BYTES:
            yield row, part, offsets[row + 1 : last + 1] - offsets[row], False
        else:
            at = 0
            while at < len(part):
                end = min(at + CHUNK_BYTES, len(part))
                while end < len(part):
                    gaps = np.flatnonzero(byte_code[part[at:end]] == 0)
                    if len(gaps):
                        end = at + int(gaps[-1]) + 1
                        break
                    end = min(end + CHUNK_BYTES, len(part))
                yield row, part[at:end], np.array([end - at]), end < len(part)
                at = end
        row = last


def batches_of_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, word_hashes, ends)`` for consecutive rows of a string column.

    Row ``first_row + k`` owns ``word_hashes[ends[k - 1]:ends[k]]``; a null text has no words.
    """
    with np.errstate(over="ignore"):
        pieces: list[np.ndarray] = []
        for row, data, ends, more in batches_of_bytes(texts):
            words, starts = hash_words(data, np.r_[0, ends[:-1]])
            ends = np.searchsorted(starts, ends)
            if more or pieces:
                pieces.append(words)
                if more:
                    continue
                words, pieces = np.concatenate(pieces), []
                ends = np.array([len(words)])
            yield row, words, ends


def batches_of_ngram_sets(texts: pa.Array, n: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield ``(first_row, sets)``: per row the sorted distinct hashes of its word n-grams.

    A text of fewer than ``n`` words has its whole word sequence as its only
    element; a text without words, or null, has the empty set.
    """
    scale = odd_constants(n, 11)
    for first_row, words, ends in batches_of_words(texts):
        with np.errstate(over="ignore"):
            grams = np.zeros(max(len(words) - n + 1, 0), np.uint64)
            for k in range(n):
                grams += words[k : k + len(grams)] * scale[k]
            grams = mix(grams)
            sets, begin = [], 0
            for end in ends.tolist():
                if end - begin >= n:
                    sets.append(np.unique(grams[begin : end - n + 1]))
                elif end > begin:
                    short = (words[begin:end] * scale[: end - begin]).sum(dtype=np.uint64)
                    sets.append(mix(np.array([short + np.uint64(end - begin)], np.uint64)))
                else:
                    sets.append(np.empty(0, np.uint64))
                begin = end
        yield first_row, sets
