"""Minimal perfect hashes of byte strings, looked up for many strings at once.

A hash of n keys has n slots, one for each key, and a displacement for every
two keys on average. A string that is no key lands on some slot too, so every
slot stores its key and a lookup compares the two.
"""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LENGTH = np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_WORD = 8
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_WORD + 1)], np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def _scaled(values: np.ndarray, size: int) -> np.ndarray:
    """The low half of each value, scaled to 0 .. size - 1."""
    return (((values & _LOW) * np.uint64(size)) >> _HALF).astype(np.int64)


class Strings:
    """Byte strings that lie anywhere in one buffer, read eight bytes at a time.

    The buffer goes on for at least eight bytes after the last string.
    """

    def __init__(self, buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.buffer, self.starts, self.lengths = buffer, starts, lengths
        self._words = np.ndarray(len(buffer) - _WORD + 1, "<u8", buffer, strides=(1,))

    @classmethod
    def of(cls, strings: list[bytes]) -> Strings:
        """The given strings, one after the other."""
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        return cls(b"".join([*strings, bytes(_WORD)]), np.cumsum(lengths) - lengths, lengths)

    def word(self, which: np.ndarray, number: int) -> np.ndarray:
        """The word of the given number in each of some strings, filled up with zeros."""
        left = np.minimum(self.lengths[which] - _WORD * number, _WORD)
        return self._words[self.starts[which] + _WORD * number] & _MASKS[left]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each string; strings of one length of up to eight bytes never share one."""
        found = self.lengths.astype(np.uint64) * _LENGTH
        which, number = np.flatnonzero(self.lengths), 0
        while len(which):
            found[which] = _mixed(found[which] * _STEP ^ self.word(which, number))
            number += 1
            which = which[self.lengths[which] > _WORD * number]
        return found


class PerfectHash:
    """Slots 0 .. n - 1 for n different keys; the keys are stored in the order of their slots.

    Of keys that share a 64-bit hash only the first gets a slot; ``left`` lists
    the places of the others, which need a hash of their own.
    """

    def __init__(self, keys: list[bytes]) -> None:
        hashes = Strings.of(keys).hashes()
        _, first = np.unique(hashes, return_index=True)
        self.left = np.setdiff1d(np.arange(len(keys)), first)
        self.size = len(first)
        slots = self._place(hashes[first])
        #: For each slot, the place of its key in ``keys``.
        self.order = np.empty(self.size, np.int64)
        self.order[slots] = first
        self.keys = Strings.of([keys[i] for i in self.order])

    def parts(self) -> tuple:
        """All that a lookup needs, as plain arrays that can be sent to tasks."""
        return self.displacements, self.keys.buffer, self.keys.starts, self.keys.lengths

    @classmethod
    def of_parts(cls, displacements: np.ndarray, *keys) -> PerfectHash:
        """The hash that ``parts`` came from, for lookups."""
        made = object.__new__(cls)
        made.displacements, made.keys = displacements, Strings(*keys)
        made.size = len(made.keys.lengths)
        return made

    def _slot(self, hashes: np.ndarray, displacement: np.ndarray | int) -> np.ndarray:
        return _scaled(_mixed(hashes + _STEP * np.asarray(displacement, np.uint64)), self.size)

    def _place(self, hashes: np.ndarray) -> np.ndarray:
        """Choose displacements, those of large buckets first, and return the slot of each hash."""
        buckets = self.size // 2 + 1
        self.displacements = np.zeros(buckets, np.int32)
        bucket = _scaled(hashes, buckets)
        by_bucket = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=buckets)
        begins = np.cumsum(sizes) - sizes
        slots, owner, free = np.empty(self.size, np.int64), np.empty(self.size, np.int64), np.ones(self.size, bool)
        for size in range(int(sizes.max(initial=0)), 1, -1):
            open_buckets = np.flatnonzero(sizes == size)
            displacement = 0
            while len(open_buckets):
                displacement += 1
                members = by_bucket[begins[open_buckets][:, None] + np.arange(size)]
                wanted = self._slot(hashes[members], displacement)
                ordered = np.sort(wanted, axis=1)
                fits = free[wanted].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                rows = np.flatnonzero(fits)
                owner[wanted[rows]] = rows[:, None]  # of buckets that want one slot, the last gets it
                rows = rows[(owner[wanted[rows]] == rows[:, None]).all(axis=1)]
                slots[members[rows]] = wanted[rows]
                free[wanted[rows]] = False
                self.displacements[open_buckets[rows]] = displacement
                open_buckets = np.delete(open_buckets, rows)
        single = np.flatnonzero(sizes == 1)
        rest = np.flatnonzero(free)
        slots[by_bucket[begins[single]]] = rest
        self.displacements[single] = -1 - rest  # a bucket of one key names its slot
        return slots

    def find(self, strings: Strings, hashes: np.ndarray) -> np.ndarray:
        """The slot of each string, or -1 for one that is no key."""
        if not self.size:
            return np.full(len(hashes), -1)
        displacement = self.displacements[_scaled(hashes, len(self.displacements))]
        slots = np.where(displacement < 0, -1 - displacement, self._slot(hashes, np.maximum(displacement, 0)))
        same = self.keys.lengths[slots] == strings.lengths
        which, number = np.flatnonzero(same & (strings.lengths > 0)), 0
        while len(which):
            equal = self.keys.word(slots[which], number) == strings.word(which, number)
            same[which[~equal]] = False
            number += 1
            which = which[equal]
            which = which[strings.lengths[which] > _WORD * number]
        return np.where(same, slots, -1)
