"""Words of whole texts as arrays: their byte spans and 64-bit codes, for work on long word sequences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Texts are worked on together up to about this many bytes; a longer text stands alone.
SLICE = 1 << 21
# Longer texts are split into words a piece at a time.
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
GAP = np.zeros(256, bool)
GAP[[0x20, *range(0x09, 0x0E)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads a hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


class Powers:
    """Powers of an odd number and of its inverse, modulo 2^64, as far as they are needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        if len(self.up) <= n:
            for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
                powers = np.full(2 * n + 1, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))


POWERS = Powers()


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``symbols[start:end]`` for each pair, from running sums."""
    POWERS.grow(len(symbols))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * POWERS.up[:len(symbols)])])
    return mixed((sums[ends] - sums[starts]) * POWERS.down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts: ``codes``, byte spans in ``data``, and where each text's words begin."""

    data: bytes
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(texts: list[bytes]) -> Words:
    """Splits texts at white space (space, and tab to carriage return)."""
    data = b"\n".join(texts) + b"\n"
    found = []
    at = 0
    while at < len(data):
        # A piece ends at white space, so that no word is cut.
        end = min(len(data), at + PIECE)
        while end < len(data) and not GAP[data[end - 1]]:
            end += 1
        piece = np.frombuffer(data, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(GAP[piece], prepend=True, append=True))
        starts, ends = edges[::2], edges[1::2]
        found.append((span_hashes(mixed(piece.astype(np.uint64) + np.uint64(1)), starts, ends), starts + at, ends + at))
        at = end
    codes, starts, ends = (np.concatenate(c) for c in zip(*found))
    begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
    return Words(data, codes, starts, ends, np.searchsorted(starts, begins))


def slices(texts: list[bytes], limit: int = SLICE) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about ``limit`` bytes together, with the place of the first."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield begin, texts[begin:i]
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, texts[begin:]
