"""Wavelet matrix: numbers as bit planes that answer questions without being unpacked.

Plane by plane, from the highest bit on, the numbers are parted into those with a 0
and those with a 1 at this bit, each in their order. Counting ones up to a place then
leads from a number's place in one plane to its place in the next. Access, counting
and finding occurrences take one such step per plane.
"""

from __future__ import annotations

import numpy as np

# Bits between stored counts of ones.
BLOCK = 512


class WaveletMatrix:
    """`n` numbers of `bits` bits each. `data` holds packed planes, each followed by its counts."""

    def __init__(self, data: bytes, n: int, bits: int):
        self.data, self.n, self.bits = data, n, bits
        packed, blocks = (n + 7) // 8, n // BLOCK + 1
        raw = np.frombuffer(data, np.uint8)
        self.planes, self.counts = [], []
        for k in range(bits):
            at = k * (packed + 4 * blocks)
            self.planes.append(raw[at : at + packed])
            self.counts.append(raw[at + packed : at + packed + 4 * blocks].copy().view(np.uint32))
        self.zeros = [n - self._ones(k, n) for k in range(bits)]

    @classmethod
    def build(cls, numbers: np.ndarray, bits: int) -> WaveletMatrix:
        parts = []
        numbers = numbers.astype(np.uint16 if bits <= 16 else np.uint32)
        for k in range(bits - 1, -1, -1):
            ones = (numbers >> k & 1).astype(bool)
            plane = np.packbits(ones)
            padded = np.zeros((len(numbers) // BLOCK + 1) * BLOCK // 8, np.uint8)
            padded[: len(plane)] = plane
            in_block = np.bitwise_count(padded).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
            parts += [plane.tobytes(), (np.cumsum(in_block, dtype=np.uint32) - in_block).tobytes()]
            numbers = np.concatenate([numbers[~ones], numbers[ones]])
        return cls(b"".join(parts), len(numbers), bits)

    def _ones(self, k: int, i: int) -> int:
        """Ones of plane k before place i."""
        block = i // BLOCK
        plane, whole = self.planes[k], i // 8
        count = int(self.counts[k][block]) + int(np.bitwise_count(plane[block * BLOCK // 8 : whole]).sum())
        return count + (int(plane[whole] >> (8 - i % 8)).bit_count() if i % 8 else 0)

    def __getitem__(self, i: int) -> int:
        value = 0
        for k in range(self.bits):
            one = int(self.planes[k][i // 8] >> (7 - i % 8) & 1)
            before = self._ones(k, i)
            value, i = value << 1 | one, self.zeros[k] + before if one else i - before
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where occurrences of `value` before place `end` lie after the last plane."""
        start = 0
        for k in range(self.bits):
            a, b = self._ones(k, start), self._ones(k, end)
            one = value >> (self.bits - 1 - k) & 1
            start, end = (self.zeros[k] + a, self.zeros[k] + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences of `value` before place `end`."""
        start, end = self._range(value, self.n if end is None else end)
        return end - start

    def find(self, value: int, which: int) -> int:
        """Place of occurrence number `which` of `value`, from 0 on."""
        start, end = self._range(value, self.n)
        if not 0 <= which < end - start:
            raise IndexError(f"{value} occurs {end - start} times")
        i = start + which
        for k in range(self.bits - 1, -1, -1):
            one = value >> (self.bits - 1 - k) & 1
            i = self._select(k, one, i - self.zeros[k] if one else i)
        return i

    def _select(self, k: int, one: int, which: int) -> int:
        """Place of the `which`-th 1 or 0 of plane k: the last place with `which` of them before it."""
        low, high = 0, self.n - 1
        while low < high:
            middle = (low + high + 1) // 2
            ones = self._ones(k, middle)
            low, high = (middle, high) if (ones if one else middle - ones) <= which else (low, middle - 1)
        return low

    def numbers(self) -> np.ndarray:
        """All numbers, in order: from the last plane up, each merges the two parts it made."""
        value = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for k in range(self.bits - 1, -1, -1):
            ones = np.unpackbits(self.planes[k], count=self.n).view(bool)
            merged = np.empty_like(value)
            merged[~ones] = value[: self.zeros[k]]
            merged[ones] = value[self.zeros[k] :] | value.dtype.type(1 << (self.bits - 1 - k))
            value = merged
        return value
