"""Order MinHash fingerprints of texts, built from Spark's own functions only.

A text's k-mers are runs of ``k`` words.  Equal k-mers are told apart by numbering them
in text order, and each numbered k-mer gets one 40-bit hash.  Each of ``TUPLES``
permutations of the hashes selects its two minimal k-mers, keeps them in the order they
have in the text, and hashes the pair.  Two texts agree in a pair only where they share
both k-mers in the same order, so the share of equal pairs falls with edit distance, and
unlike MinHash it also falls when passages change places.

The permutations are ``hash XOR r`` for ``TUPLES`` values ``r`` that differ in their top
bits.  The two minimal hashes under any of them are among the two smallest of each block
of hashes with equal top bits, so after one sort a text of any length is down to at most
``2 * TUPLES`` candidates.

Defined results: null counts as empty; texts of fewer than ``k`` words are one k-mer;
equal texts have equal fingerprints.  Positions are exact up to 2^24 words, beyond which
k-mers count as being in one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BITS = 5
TUPLES = 1 << BLOCK_BITS
_AT_BITS = 24
_AT = (1 << _AT_BITS) - 1
_SIGN = -(1 << 63)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _packed(hashed: Column, at: Column) -> Column:
    """A hash's top 40 bits over a position's 24."""
    return hashed.bitwiseAND(F.lit(~_AT)).bitwiseOR(at)


def _same_top(x: Column, y: Column, low_bits: int) -> Column:
    """Whether two numbers agree above their low bits."""
    return F.shiftrightunsigned(x.bitwiseXOR(y), low_bits) == 0


def _numbered(kmers: Column) -> Column:
    """Sorted (k-mer, position) numbers with the hash of every repeated k-mer replaced by
    one of its k-mer and occurrence.  First occurrences keep theirs, so most texts, which
    repeat no k-mer, stay as they are."""
    starts = F.filter(F.sequence(F.lit(0), F.size(kmers) - 1),
                      lambda i: (i == 0) | ~_same_top(F.get(kmers, i), F.get(kmers, i - 1), _AT_BITS))

    def occurrences(start: Column, end: Column) -> Column:
        own = F.get(kmers, start)
        return F.when(end == start + 1, F.array(own)).otherwise(F.transform(
            F.slice(kmers, start + 1, end - start), lambda x, i: F.when(i == 0, x).otherwise(
                _packed(F.xxhash64(F.shiftright(own, _AT_BITS), i), x.bitwiseAND(F.lit(_AT))))))

    return _let(starts, lambda s: F.when(F.size(s) == F.size(kmers), kmers).otherwise(F.sort_array(F.flatten(F.zip_with(
        s, F.concat(F.slice(s, 2, F.size(s)), F.array(F.size(kmers))), occurrences)))))


def _pair(low: Column, block: Column) -> Column:
    """Four hex digits for the two minimal k-mers of one permutation, in text order."""
    turn = F.shiftleft(block.cast("long"), 64 - BLOCK_BITS).bitwiseXOR(F.lit(_SIGN))

    def digits(one: Column, two: Column) -> Column:
        first = one.bitwiseAND(F.lit(_AT)) <= two.bitwiseAND(F.lit(_AT))
        part = [F.shiftright(x.bitwiseXOR(turn), _AT_BITS) for x in (one, two)]
        pair = F.when(first, F.xxhash64(*part)).otherwise(F.xxhash64(*part[::-1]))
        return F.lpad(F.lower(F.hex(pair.bitwiseAND(F.lit(0xFFFF)))), 4, "0")

    def least_two(turned: Column) -> Column:
        return _let(F.array_min(turned), lambda one: _let(
            F.coalesce(F.array_min(F.filter(turned, lambda x: x > one)), one), lambda two: digits(one, two)))

    return _let(F.transform(low, lambda x: x.bitwiseXOR(turn)), least_two)


def order_minhash(text: Column, k: int = 5) -> Column:
    """The fingerprint of a text: four hex digits for each of ``TUPLES`` pairs."""
    words = F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+")

    def kmers(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(w) - k, F.lit(0)))
        return F.sort_array(F.transform(at, lambda i: _packed(
            F.xxhash64(F.slice(w, i + 1, k)), F.least(i, F.lit(_AT)).cast("long"))))

    def smallest(x: Column) -> Column:
        return F.filter(x, lambda v, i: (i < 2) | ~_same_top(F.get(x, i - 2), v, 64 - BLOCK_BITS))

    low = _let(_let(words, kmers), lambda s: _let(_numbered(s), smallest))
    return _let(low, lambda l: F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(TUPLES - 1)), lambda j: _pair(l, j)), ""))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal pairs in two fingerprints, from 0 to 1."""
    equal = F.filter(F.sequence(F.lit(0), F.lit(TUPLES - 1)),
                     lambda i: F.substr(one, i * 4 + 1, F.lit(4)) == F.substr(other, i * 4 + 1, F.lit(4)))
    return F.size(equal) / F.lit(float(TUPLES))
