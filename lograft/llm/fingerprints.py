"""Document fingerprints that scale with the document.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range.  Unlike a sketch of fixed size it grows with its text, so the share of a
short document found in a very long one can be told from their fingerprints,
and the fingerprint of a union is the union of fingerprints.  All of it is
built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 2
# Hashes are cut to 48 bits, which twelve hexadecimal digits hold.
HASH_BITS = 48


def _once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """A hash for each stretch of ``words`` consecutive words of ``text``, in
    order.  A shorter text is one stretch; NULL and empty texts have one too."""
    split = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    hashes = lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)]),
    )
    return _once(split, hashes)


def sketch(hashes: Column, fraction: float = FRACTION) -> Column:
    """The distinct hashes below ``fraction`` of the range, sorted, or else the
    lowest one, so that no sketch is empty."""
    cut = F.transform(hashes, lambda h: F.shiftrightunsigned(h, 64 - HASH_BITS))
    low = lambda c: F.filter(c, lambda h: h < int(fraction * 2**HASH_BITS))
    lowest = lambda c: _once(low(c), lambda kept: F.when(F.size(kept) > 0, kept).otherwise(F.array(F.array_min(c))))
    return F.array_sort(F.array_distinct(_once(cut, lowest)))


def fingerprint(text: Column, fraction: float = FRACTION) -> Column:
    """Sketch of the word shingles of ``text`` as an array of hashes.  Equal
    texts have equal fingerprints; NULL counts as an empty text."""
    return sketch(shingle_hashes(text), fraction)


def merge(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Fingerprint of two texts taken together, from their fingerprints."""
    both = F.array_union(a, b)
    low = F.filter(both, lambda h: h < int(fraction * 2**HASH_BITS))
    return F.array_sort(F.when(F.size(low) > 0, low).otherwise(F.array(F.array_min(both))))


def as_text(sketch: Column) -> Column:
    """The hashes as one string of twelve hexadecimal digits each."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), HASH_BITS // 4, "0")), "")


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have."""
    return _once(F.size(F.array_intersect(a, b)), lambda both: both / (F.size(a) + F.size(b) - both))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of the first text that the second has."""
    return F.size(F.array_intersect(a, b)) / F.size(a)
