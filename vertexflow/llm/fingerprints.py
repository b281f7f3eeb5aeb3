"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003).

Every run of ``gram`` characters has a rolling hash. Of each ``window`` consecutive hashes the
least one is chosen, the rightmost if several are equal, and the chosen hashes with their places
are the fingerprint. Two texts that share ``gram + window - 1`` characters in a row therefore share
a chosen hash, and its places lead to the passage in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vertexflow.llm.tables import use_small_batches
from vertexflow.llm.words import batches_of_bytes, mix, odd_constants

GRAM = 16
WINDOW = 32

#: Long texts are read in parts that end after an ASCII character.
_PARTS = (np.arange(256) >= 128).astype(np.uint64)
_BASE = odd_constants(1, 41)[0]
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE_BITS = np.uint64(24)
_FINGERPRINT = pa.struct([("places", pa.list_(pa.int32())), ("hashes", pa.list_(pa.int64()))])


def _rolling_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` codes from each place on: a difference of sums, shifted back by the base's inverse."""
    powers = np.full(len(codes), _BASE)
    back = np.full(len(codes), _BASE_INVERSE)
    powers[:1] = back[:1] = 1
    sums = np.cumsum(codes * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64)
    window_sums = sums[gram - 1 :].copy()
    window_sums[1:] -= sums[: len(window_sums) - 1]
    return mix(window_sums * np.cumprod(back, dtype=np.uint64)[: len(window_sums)])


def _least_in_windows(keys: np.ndarray, window: int) -> np.ndarray:
    """The least key of the ``window`` keys from each place on, by windows that double in size."""
    size = 1
    while 2 * size <= window:
        keys, size = np.minimum(keys[: len(keys) - size], keys[size:]), 2 * size
    rest = window - size
    return np.minimum(keys[: len(keys) - rest], keys[rest:])


def winnow(codes: np.ndarray, ends: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chosen hashes of consecutive texts, given as character codes: ``(text, place, hash)`` in order.

    A text with fewer hashes than a window is one window; one shorter than ``gram`` has one hash.
    """
    pad = gram + window
    sizes = np.diff(ends, prepend=0)
    begins = np.r_[0, ends[:-1]] + pad * np.arange(len(ends))
    padded = np.zeros(len(codes) + pad * (len(ends) + 1), np.uint64)
    padded[np.arange(len(codes)) + np.repeat(pad * np.arange(len(ends)), sizes)] = codes.astype(np.uint64) + np.uint64(1)
    hashes = _rolling_hashes(padded, gram)

    grams = np.where(sizes > 0, np.maximum(sizes - gram + 1, 1), 0)
    inside = np.zeros(len(hashes) + 1, np.int32)
    np.add.at(inside, begins, np.where(grams > 0, 1, 0))
    np.add.at(inside, begins + grams, np.where(grams > 0, -1, 0))
    place = np.arange(len(hashes), dtype=np.uint64)
    last = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    keys = (hashes & ~last) | (last - place)  # of equal hashes, the rightmost is least
    keys[np.cumsum(inside[:-1]) == 0] = ~np.uint64(0)

    windows = np.where(grams > 0, np.maximum(grams - window + 1, 1), 0)
    text = np.repeat(np.arange(len(ends)), windows)
    starts = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + begins[text]
    chosen = (last - (_least_in_windows(keys, window)[starts] & last)).astype(np.int64)
    first = np.diff(chosen, prepend=-1) != 0
    chosen, text = chosen[first], text[first]
    return text, chosen - begins[text], hashes[chosen]


def _fingerprints(texts: pa.Array, gram: int, window: int) -> pa.Array:
    """One fingerprint for each row of a string column; null texts count as empty."""
    sizes, places, hashes = np.zeros(len(texts), np.int64), [], []
    carried, before = np.empty(0, np.uint32), 0
    with np.errstate(over="ignore"):
        for row, data, ends, more in batches_of_bytes(texts, _PARTS):
            codes = np.frombuffer(data.tobytes().decode(errors="replace").encode("utf-32-le"), np.uint32)
            code_ends = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][ends]
            if more or len(carried):  # a part of one long text, with the characters that its windows share with the last part
                codes = np.concatenate([carried, codes])
                code_ends = np.array([len(codes)])
            text, place, found = winnow(codes, code_ends, gram, window)
            place = place + before
            if len(carried) and len(places[-1]) and len(place) and places[-1][-1] == place[0]:
                text, place, found = text[1:], place[1:], found[1:]
            np.add.at(sizes, row + text, 1)
            places.append(place)
            hashes.append(found)
            before = before + len(codes) - (gram + window - 2) if more else 0
            carried = codes[len(codes) - (gram + window - 2) :] if more else codes[:0]
    ends = pa.array(np.cumsum(np.r_[0, sizes]).astype(np.int32))
    columns = [
        pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*places, np.empty(0, np.int64)]).astype(np.int32))),
        pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*hashes, np.empty(0, np.uint64)]).view(np.int64))),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_FINGERPRINT))


def fingerprint_texts(docs: DataFrame, *columns: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Turn the text ``columns`` into fingerprints, ``struct<places, hashes>``; all other columns stay.

    Places count characters from 0 and ascend. Equal texts have equal fingerprints. A text
    shorter than ``gram`` has one hash; null and empty texts have none. Rows are handled one by
    one, so repeated rows stay repeated. Long texts are read in parts, in bounded memory.
    """
    use_small_batches(docs.sparkSession)
    fields = ", ".join(
        f"`{f.name.replace('`', '``')}` " + ("struct<places: array<int>, hashes: array<bigint>>" if f.name in columns else f.dataType.simpleString())
        for f in docs.schema
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays(
                [_fingerprints(c, gram, window) if n in columns else c for n, c in zip(names, batch.columns)], names=names
            )

    return docs.mapInArrow(run, fields)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of the hashes of two fingerprints that both have (0 to 1); 1 if neither has any."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    both = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    either = F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(either == 0, F.lit(1.0)).otherwise(both / either)


def as_string(fingerprint: str) -> Column:
    """A fingerprint's hashes in hexadecimal digits, in the order of the text."""
    return F.array_join(F.transform(F.col(fingerprint)["hashes"], lambda h: F.hex(h)), " ")
