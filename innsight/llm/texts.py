"""Words and rolling hashes of whole Arrow batches, as numpy arrays.

Texts are handled as UTF-8 bytes. A batch is cut into slices of half a
megabyte, so working arrays stay small whatever the batch size. A longer text
is a slice of its own, whose bytes are read in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
PIECE_BYTES = 1 << 20  # of one text longer than a slice, worked on at once
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def byte_table(members: bytes) -> np.ndarray:
    """A 256-entry truth table of the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


# Words between ASCII white space.
NON_SPACE = ~byte_table(WHITE_SPACE)
# Words of letters and digits: every byte from 0x80 up belongs to a letter.
ALPHANUMERIC = byte_table(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Slice(NamedTuple):
    first: int  # row of the batch that comes first
    data: np.ndarray  # bytes of all rows, one after the other
    offsets: np.ndarray  # where each row starts; one more entry than rows


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray  # first word of each row; one more entry than rows


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The rows of a string or binary array in slices of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def words(part: Slice, member: np.ndarray) -> Words:
    """Maximal runs of member bytes; a run never crosses a row's end."""
    starts, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at in range(0, len(part.data), PIECE_BYTES):
        inside = member[part.data[at:at + PIECE_BYTES]]
        before = np.concatenate([[at > 0 and member[part.data[at - 1]]], inside[:-1]])
        first, last = np.searchsorted(part.offsets, [at, at + len(inside)])
        fresh = np.zeros(len(inside), bool)
        fresh[part.offsets[first:last] - at] = True
        starts.append(at + np.flatnonzero(inside & (fresh | ~before)))
        ends.append(at + np.flatnonzero(before & (fresh | ~inside)))
    if len(part.data) and member[part.data[-1]]:
        ends.append(np.array([len(part.data)]))
    found = np.concatenate(starts)
    return Words(found, np.concatenate(ends), np.searchsorted(found, part.offsets))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes so that any bits of them can be used."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes; see ``span_hashes``."""
    _, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * inverse[:-1], out=sums[1:])
    return sums


def span_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings between starts and ends, equal for equal strings."""
    power, _ = powers(len(prefixes))
    return mix((prefixes[ends] - prefixes[starts]) * power[starts])


def word_hashes(part: Slice, found: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, by default with A to Z read as a to z."""
    hashes = np.zeros(len(found.starts), np.uint64)
    first = 0
    while first < len(hashes):
        begin = found.starts[first]
        last = max(first + 1, int(np.searchsorted(found.ends, begin + PIECE_BYTES, "right")))
        if found.ends[first] - begin > PIECE_BYTES:
            hashes[first] = _long_hash(part.data[begin:found.ends[first]], lower)
        else:
            data = part.data[begin:found.ends[last - 1]]
            prefixes = prefix_hashes(LOWER[data] if lower else data)
            hashes[first:last] = span_hashes(prefixes, found.starts[first:last] - begin, found.ends[first:last] - begin)
        first = last
    return hashes


def _long_hash(data: np.ndarray, lower: bool) -> np.uint64:
    """The hash of one string of any length, read piece by piece."""
    total = 0
    for at in range(0, len(data), PIECE_BYTES):
        piece = data[at:at + PIECE_BYTES]
        total += int(prefix_hashes(LOWER[piece] if lower else piece)[-1]) * pow(_INVERSE, at, 1 << 64)
    return mix(np.array([total % (1 << 64)], np.uint64))[0]


def grams(hashes: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of k words and the places of their first words.

    ``bounds`` are the rows' first words; no run crosses a row's end.
    """
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:n].copy()
    for j in range(1, k):
        total = mix(total) + hashes[j:j + n]
    whole = np.ones(n, bool)
    for j in range(1, k):
        cut = bounds[1:-1] - j
        whole[cut[(cut >= 0) & (cut < n)]] = False
    at = np.flatnonzero(whole)
    return mix(total[at]), at


def seeded(value: int) -> np.uint64:
    return mix(np.array([value], np.uint64))[0]
