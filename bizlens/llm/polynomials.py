"""Exact eigenvalues and precise eigenvectors of a symmetric integer matrix of modest size.

The characteristic polynomial is computed modulo many primes, from the Hessenberg form of the matrix,
and put together by Chinese remaindering. All its roots are real, so sign changes after a shift count
the roots above a number exactly, and halving finds each to any precision. An eigenvector is the
null vector of the matrix less its eigenvalue, found by inverse iteration in long decimals.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from math import comb

import numpy as np

DIGITS = 80  # of decimals in inverse iteration
ROOT_BITS = 200  # relative precision of a root


def primes_below(limit: int) -> Iterator[int]:
    """Primes below ``limit``, the largest first."""
    small = [p for p in range(2, int(limit**0.5) + 1) if all(p % q for q in range(2, int(p**0.5) + 1))]
    divisors = np.array(small)
    for n in range(limit - 1, 1, -1):
        if (n % divisors[divisors < n]).all():
            yield n


def characteristic_modulo(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - ``matrix``) modulo the prime ``p`` (below 2**31), lowest first."""
    h = np.array(matrix % p, np.int64)
    size = len(h)
    for k in range(size - 2):  # similar transformations that clear column k below the subdiagonal
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % p).sum(axis=1)) % p
    leading = [np.eye(1, size + 1, dtype=np.int64)[0]]  # polynomials of the leading blocks
    for k in range(size):
        grown = np.roll(leading[k], 1) - h[k, k] * leading[k] % p
        product = 1
        for i in range(k - 1, -1, -1):
            product = product * int(h[i + 1, i]) % p
            grown -= int(h[i, k]) * product % p * leading[i] % p
        leading.append(grown % p)
    return leading[size].tolist()


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - ``matrix``), lowest first, for a positive semidefinite matrix of Python integers."""
    size, trace = len(matrix), int(np.trace(matrix))
    bound = 2 * max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1)) + 1  # no coefficient is larger
    found, modulus = [0] * (size + 1), 1
    for p in primes_below(1 << 31):
        inverse = pow(modulus, -1, p)
        found = [c + modulus * ((r - c) * inverse % p) for c, r in zip(found, characteristic_modulo(matrix, p))]
        modulus *= p
        if modulus > bound:
            return [c - modulus if 2 * c > modulus else c for c in found]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots of a polynomial with only real roots are larger than ``at``, repeated ones counted each."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += at * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[tuple[int, int]]:
    """The ``count`` largest roots above 0, each as (r, s) for r / 2**s, right to ``bits`` binary digits."""
    degree, roots = len(polynomial) - 1, []
    top = 1
    while roots_above(polynomial, top):
        top *= 2
    for place in range(1, min(count, roots_above(polynomial, 0)) + 1):
        low, high, shift, scaled = 0, top, 0, polynomial
        while low.bit_length() < bits:
            if high - low == 1:  # continue with the polynomial of the roots times 2**64
                low, high, shift = low << 64, high << 64, shift + 64
                scaled = [c << (shift * (degree - k)) for k, c in enumerate(polynomial)]
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= place else (low, middle)
            if high - low <= low >> bits:
                break
        roots.append((low, shift))
    return roots


def eigenvectors(matrix: np.ndarray, values: list[Decimal]) -> np.ndarray:
    """Unit eigenvectors, one per row, of ``matrix`` to its eigenvalues ``values``; repeated ones get orthogonal vectors."""
    size, found = len(matrix), []
    start = np.random.default_rng(3).integers(1, 1000, (len(values), size))
    exact = np.array([[Decimal(int(c)) for c in row] for row in matrix], object)
    for value, guess in zip(values, start):
        system = exact - np.diag([value] * size)
        vector = np.array([Decimal(int(g)) for g in guess], object)
        for _ in range(3):
            for other in found:
                vector = vector - (vector @ other) * other
            vector = solved(system, vector)
            vector = vector / (vector @ vector).sqrt()
        for other in found:
            vector = vector - (vector @ other) * other
        found.append(vector / (vector @ vector).sqrt())
    return np.array(found, object)


def solved(system: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The solution of a nearly singular system by elimination with row exchanges; a pivot of 0 counts as tiny."""
    a, size = np.column_stack([system, right]), len(system)
    tiny = max(abs(system).max(), Decimal(1)).scaleb(-DIGITS)
    for k in range(size):
        pivot = k + int(np.argmax(abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1 :, k:] = a[k + 1 :, k:] - np.outer(a[k + 1 :, k] / a[k, k], a[k, k:])
    out = np.array([Decimal(0)] * size, object)
    for k in range(size - 1, -1, -1):
        out[k] = (a[k, size] - a[k, k + 1 : size] @ out[k + 1 :]) / a[k, k] if k + 1 < size else a[k, size] / a[k, k]
    return out


def principal_components(matrix: np.ndarray, count: int) -> tuple[list[Decimal], np.ndarray]:
    """Up to ``count`` largest eigenvalues above 0 of a positive semidefinite integer matrix, and their unit vectors."""
    with localcontext(prec=DIGITS):
        roots = largest_roots(characteristic_polynomial(matrix), count)
        values = [Decimal(r) / Decimal(2) ** s for r, s in roots]
        return values, eigenvectors(matrix, values) if values else np.zeros((0, len(matrix)), object)
