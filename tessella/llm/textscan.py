"""Scan many texts at once with NumPy: words, lines and 64-bit hashes without a Python loop over words.

Texts are laid end to end as UTF-8 bytes with a line feed after each, so that
one pass over the byte array serves all of them. Work goes in blocks of about
``BLOCK_BYTES`` to bound memory; a longer text is a block of its own and is
never cut.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 18
WHITE_SPACE = b"\t\n\x0b\x0c\r "


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the splitmix64 finaliser)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def as_bytes(texts: Sequence[str | None]) -> list[bytes]:
    """UTF-8 of each text; a missing text is empty."""
    return [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]


def blocks(sizes: Sequence[int], limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most ``limit``, or hold a single item."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if i > first and total + size > limit:
            yield slice(first, i)
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield slice(first, len(sizes))


class Hasher:
    """Hashes of byte ranges from prefix sums of a polynomial; one instance serves one task."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.plain = mixed(np.arange(1, 257, dtype=np.uint64))
        self.folded = self.plain.copy()
        self.folded[ord("A") : ord("Z") + 1] = self.plain[ord("a") : ord("z") + 1]
        self._grow(BLOCK_BYTES + 1024)

    def _grow(self, size: int) -> None:
        inverse = pow(self.BASE, -1, 1 << 64)
        self.powers = np.cumprod(np.full(size, self.BASE, np.uint64))
        self.inverses = np.cumprod(np.full(size, inverse, np.uint64))

    def ranges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """One hash per byte range; with ``fold_case``, A-Z count as a-z."""
        if len(data) > len(self.powers):
            self._grow(len(data) * 5 // 4)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.folded if fold_case else self.plain)[data] * self.powers[: len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverses[np.minimum(starts, len(data) - 1)] + (ends - starts).astype(np.uint64))


class Block:
    """Some texts laid end to end: ``data`` holds the bytes, ``bounds`` where each text starts."""

    def __init__(self, texts: list[bytes]) -> None:
        self.count = len(texts)
        self.data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        self.bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts]))).astype(np.int64)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every maximal run of bytes other than ASCII white space."""
        table = np.zeros(256, bool)
        table[list(WHITE_SPACE)] = True
        space = np.concatenate(([True], table[self.data]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        return edges[::2], edges[1::2]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every line, split at line feeds; each text has one line at least."""
        ends = np.flatnonzero(self.data == ord("\n"))
        return np.concatenate(([0], ends[:-1] + 1)), ends

    def per_text(self, starts: np.ndarray) -> np.ndarray:
        """How many of the ascending ``starts`` lie in each text."""
        return np.diff(np.searchsorted(starts, self.bounds))

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """The text in which each of the ascending ``starts`` lies."""
        return np.repeat(np.arange(self.count), self.per_text(starts))


def windows(hashes: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``length`` consecutive words from every word on, and whether they lie in one text."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for j in range(length):
        total = total * np.uint64(Hasher.BASE) + hashes[j : j + n]
    return mixed(total), owners[:n] == owners[length - 1 : length - 1 + n]


def by_owner(owners: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """An order that sorts by owner, then hash."""
    order = np.argsort(hashes, kind="stable")
    return order[np.argsort(owners[order], kind="stable")]


def shingle_sets(block: Block, hasher: Hasher, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text as ``(owner, hash)``, sorted by both.

    Words are compared with A-Z lower-cased. A text of fewer than ``length``
    words has its whole word sequence as its only shingle; one without words has none.
    """
    starts, ends = block.words()
    words, owners = hasher.ranges(block.data, starts, ends, fold_case=True), block.owners(starts)
    hashes, whole = windows(words, owners, length)
    parts, owned = [hashes[whole]], [owners[: len(hashes)][whole]]
    per_text = block.per_text(starts)
    first = np.cumsum(per_text) - per_text
    for short in range(1, length):
        texts = np.flatnonzero(per_text == short)
        total = np.full(len(texts), short, np.uint64)
        for j in range(short):
            total = total * np.uint64(Hasher.BASE) + words[first[texts] + j]
        parts.append(mixed(total + np.uint64(short)))
        owned.append(texts)
    hashes, owners = np.concatenate(parts), np.concatenate(owned)
    order = by_owner(owners, hashes)
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return owners[new], hashes[new]
