"""Keyed permutations of small ranges and of texts with a fixed format."""

from __future__ import annotations

import hashlib
import math

ROUNDS = 8


class Permuter:
    """Permutes numbers 0..size-1 under a key; each ``kind`` has its own permutation.

    A Feistel network runs over two digits in base ``ceil(sqrt(size))``; results
    outside the range are permuted again, which keeps it one-to-one.
    """

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _round(self, kind: str, step: int, half: int, base: int) -> int:
        said = f"{kind}|{step}|{half}".encode()
        size = (base.bit_length() + 7) // 8 + 8
        return int.from_bytes(hashlib.blake2b(said, key=self.key, digest_size=min(size, 64)).digest(), "big") % base

    def number(self, value: int, size: int, kind: str) -> int:
        base = math.isqrt(size - 1) + 1 if size > 1 else 1
        while True:
            left, right = divmod(value, base)
            for step in range(ROUNDS):
                left, right = right, (left + self._round(kind, step, right, base)) % base
            value = left * base + right
            if value < size:
                return value

    def text(self, value: str, kind: str) -> str:
        """Digits stay digits, letters stay letters of their case; the rest stays in place.

        Only ASCII letters and digits move, all of them through one permutation of
        every text with this pattern.
        """
        sizes = [10 if "0" <= c <= "9" else 26 if "a" <= c.lower() <= "z" else 1 for c in value]
        total, number = 1, 0
        for c, size in zip(value, sizes):
            if size > 1:
                number = number * size + (ord(c) - 48 if size == 10 else ord(c.lower()) - 97)
                total *= size
        number = self.number(number, total, f"{kind}|{len(value)}|{total}") if total > 1 else 0
        out = []
        for c, size in zip(reversed(value), reversed(sizes)):
            if size > 1:
                number, rest = divmod(number, size)
                c = chr(48 + rest) if size == 10 else chr((65 if c.isupper() else 97) + rest)
            out.append(c)
        return "".join(reversed(out))
