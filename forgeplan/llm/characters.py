"""Texts as arrays of character codes, for scans of whole batches with numpy."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa

BLANK, LETTER, DIGIT, MARK = range(4)
_BASE = np.uint64(0x100000001B3)


@cache
def kinds() -> np.ndarray:
    """BLANK, LETTER, DIGIT or MARK for every 16-bit code."""
    chars = [chr(i) for i in range(65536)]
    return np.array([BLANK if c.isspace() else LETTER if c.isalpha() else DIGIT if c.isdigit() else MARK for c in chars], np.uint8)


@cache
def lowered() -> np.ndarray:
    """The code of the lower-case form, where that is one code."""
    lower = [chr(i).lower() for i in range(65536)]
    return np.array([ord(c) if len(c) == 1 and ord(c) < 65536 else i for i, c in enumerate(lower)], np.uint16)


def text_codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-16 codes of all texts, a line feed after each, and where each text starts."""
    packed = [((t or "") + "\n").encode("utf-16-le", "surrogatepass") for t in texts]
    starts = np.cumsum([0, *(len(p) // 2 for p in packed)])[:-1]
    return np.frombuffer(b"".join(packed), np.uint16), starts


def slices(texts: list[str | None], most: int = 1 << 20) -> Iterator[slice]:
    """Consecutive slices of up to ``most`` characters; a longer text is a slice of its own.

    They bound the memory of a scan, whatever the lengths of the texts. After the last one, freed
    memory goes back to the system, as a worker lives on and others need that memory.
    """
    return length_slices([len(text or "") for text in texts], most)


def length_slices(lengths: Iterable[int], most: int = 1 << 20) -> Iterator[slice]:
    """The same for texts of which only the lengths are known yet."""
    start = size = end = 0
    for end, length in enumerate(lengths, 1):
        if size and size + length + 1 > most:
            yield slice(start, end - 1)
            start, size = end - 1, 0
        size += length + 1
    if start < end:
        yield slice(start, end)
    pa.default_memory_pool().release_unused()
    if trim := _trim():
        trim(0)


@cache
def _trim():
    """The C library's function that returns freed memory, where it has one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", None)


class Numbering(dict):
    """Numbers strings in the order in which they first come up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number

    def of(self, lists: list[list[str]]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The numbers of all strings, the length of each list, and the strings that are new."""
        known, count = len(self), np.array([len(x) for x in lists], np.int64)
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(lists)), np.int64, int(count.sum()))
        return numbers, count, list(islice(reversed(self), len(self) - known))[::-1]


def spans(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions of the spans that start at ``begin``, one after the other."""
    before = np.cumsum(length) - length
    return np.arange(int(length.sum())) + np.repeat(begin - before, length)


def runs_of(kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of one kind, blanks left out."""
    edge = np.flatnonzero(np.diff(kind, prepend=np.uint8(255))).astype(np.int64)
    ends = np.append(edge[1:], len(kind))
    full = kind[edge] != BLANK
    return edge[full], ends[full]


def owners(starts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The text that each position belongs to."""
    return np.searchsorted(texts, starts, side="right") - 1


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """64-bit hashes of whole runs, then of their first so many characters (0 for shorter runs)."""
    with np.errstate(over="ignore"):
        size = int((ends - starts).max(initial=0)) + 1
        powers = np.cumprod(np.full(size, _BASE, np.uint64))
        terms = np.zeros(len(codes) + 1, np.uint64)
        if len(starts):
            first = starts[0]
            place = np.arange(first, len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
            terms[first + 1 :] = (codes[first:].astype(np.uint64) + np.uint64(1)) * powers[np.minimum(place, size - 1)]
        sums = np.cumsum(terms)
        whole = (sums[ends] - sums[starts]) * np.uint64(2) + np.uint64(1)
        out = [whole]
        for n in lengths:
            upto = np.minimum(starts + n, ends)
            out.append(np.where(ends - starts >= n, (sums[upto] - sums[starts]) * np.uint64(2), np.uint64(0)))
    return out
