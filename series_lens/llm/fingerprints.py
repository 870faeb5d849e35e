"""Document fingerprints by one-permutation MinHash.

Every run of ``SHINGLE`` words is hashed once. The top bits of a hash choose one of ``BINS`` bins,
and each bin keeps its smallest hash. An empty bin copies the value of a filled one, drawn by a hash
of both bins (optimal densification), so that equal bins are copied alike in every document. The
fingerprint stores the low ``BITS`` bits of each value, packed into longs; two fingerprints agree in
a bin by chance once in 2**BITS, which the likeness corrects.

Words are runs of characters other than white space. A text with fewer words counts as one run of all
of them, so a null or empty text has the fingerprint of no words, unlike any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
BITS = 8
_LANES = 64 // BITS
_LOW = 0x0101010101010101


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def shingle_hashes(text: Column | str) -> Column:
    """A hash for every run of ``SHINGLE`` words of a text."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+"), "")

    def runs(hashed: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashed) - SHINGLE, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(hashed, i + k) for k in range(SHINGLE))))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")


def filled_bins(hashes: Column) -> Column:
    """(bin, value) of the bins that hold a hash; value is the smallest there."""
    # Sorted hashes stand by bin, each bin's smallest first.
    firsts = _let(F.sort_array(hashes), lambda ordered: F.filter(
        ordered, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(ordered, i - 1)))))
    return F.transform(firsts, lambda h: F.struct(_bin(h).alias("bin"), h.alias("value")))


def fill_empty_bins(filled: Column) -> Column:
    """Values of all bins in order; ``filled`` is bound to one value already."""
    empty = F.array_except(F.sequence(F.lit(0), F.lit(BINS - 1)), F.transform(filled, lambda f: f["bin"]))
    copies = F.transform(empty, lambda b: F.struct(
        b.alias("bin"),
        F.array_min(F.transform(filled, lambda f: F.struct(
            F.xxhash64(b, f["bin"]).alias("draw"), f["value"].alias("value"))))["value"].alias("value")))
    return F.transform(F.sort_array(F.concat(filled, copies)), lambda f: f["value"])


def pack_bins(values: Column) -> Column:
    """The low bits of each bin's value, several bins to a long."""
    def word(i: Column) -> Column:
        out = F.lit(0).cast("long")
        for lane in range(_LANES):
            low = F.get(values, i * _LANES + lane).bitwiseAND(F.lit((1 << BITS) - 1))
            out = out.bitwiseOR(F.shiftleft(low, lane * BITS))
        return out
    return F.transform(F.sequence(F.lit(0), F.lit(BINS // _LANES - 1)), word)


def fingerprint(text: Column | str) -> Column:
    """The packed fingerprint of a text, an array of longs."""
    return _let(_let(filled_bins(shingle_hashes(text)), fill_empty_bins), pack_bins)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common word runs, 0 to 1, from two packed fingerprints."""
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for shift in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        return F.bit_count(bits.bitwiseAND(F.lit(_LOW)))
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    agreeing = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n) / BINS
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (agreeing - chance) / (1 - chance))


def as_text(packed: Column | str) -> Column:
    """A packed fingerprint as hexadecimal text."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")
