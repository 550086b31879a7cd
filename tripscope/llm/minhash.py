"""Document fingerprints by one-permutation MinHash with optimal densification.

The words of a text make overlapping shingles, and each shingle is hashed once. The top
bits of a hash choose one of 256 bins, and the smallest hash in each bin represents it.
An empty bin borrows from a filled one, which it finds in a random order of its own, so
that two texts with the same filled bins borrow alike. Each bin's value is then hashed with
the bin's number, and four bits of that are kept as one hex digit. Bins of unrelated texts then agree in one case of 16,
which the likeness of two fingerprints allows for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.common import WORD

BINS = 256
#: Bits of a hash below those that choose the bin.
VALUE_BITS = 56
#: Bins that an empty bin tries before it ranks all filled ones.
TRIES = 24
DIGITS = "0123456789abcdef"


def _array(values) -> Column:
    """A constant array, parsed once."""
    return F.expr(f"array({', '.join(values)})")


def _steps(text: Column, shingle_words: int) -> dict[str, Column]:
    """Columns that lead from a text to its fingerprint, one after another."""
    low = (1 << VALUE_BITS) - 1
    # The greatest value of each bin: sorted in, it shows where a bin has nothing else.
    ends = _array(f"{(b - BINS // 2) * (1 << VALUE_BITS) + low}L" for b in range(BINS))
    tries = ", ".join(
        f"get(_bins, get(array({', '.join(str(_random_bin(b, a)) for b in range(BINS))}), b))" for a in range(TRIES)
    )
    later = ", ".join(f"get(_words, i + {k})" for k in range(1, shingle_words))
    return {
        "_words": F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)),
        "_shingles": F.expr(
            f"if(size(_words) < {shingle_words}, array(xxhash64(_words)), "
            f"slice(transform(_words, (w, i) -> xxhash64(w, {later})), 1, greatest(1, size(_words) - {shingle_words - 1})))"
        ),
        "_sorted": F.sort_array(F.concat(F.col("_shingles"), ends)),
        "_bins": F.expr(
            f"transform(filter(_sorted, (x, i) -> i = 0 or shiftright(x, {VALUE_BITS}) <> shiftright(get(_sorted, i - 1), {VALUE_BITS})), "
            f"x -> if((x & {low}L) = {low}L, null, x))"
        ),
        "_filled": F.expr("filter(transform(_bins, (v, b) -> if(v is null, null, b)), b -> b is not null)"),
        "fingerprint": F.expr(
            f"array_join(transform(transform(_bins, (v, b) -> coalesce(v, {tries}, "
            "get(_bins, array_min(transform(_filled, c -> struct(xxhash64(b, c) as h, c as c))).c))), "
            f"(v, b) -> substr('{DIGITS}', cast(xxhash64(v, b) & 15 as int) + 1, 1)), '')"
        ),
    }


def _random_bin(bin_: int, attempt: int) -> int:
    """A fixed pseudo-random bin for each bin and attempt (a 64-bit mixing step)."""
    x = (bin_ * 0x9E3779B97F4A7C15 + (attempt + 1) * 0xBF58476D1CE4E5B9) % (1 << 64)
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 % (1 << 64)
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB % (1 << 64)
    return (x ^ (x >> 31)) % BINS


def with_fingerprint(docs: DataFrame, text_column: str = "text", name: str = "fingerprint", shingle_words: int = 5) -> DataFrame:
    """``docs`` with the ``name`` column: 256 hex digits; a same-named column is replaced.

    A text of fewer words than a shingle has its whole word sequence as one shingle.
    Null, empty and blank texts are alike: their sequence has no words. Equal texts have
    equal fingerprints.
    """
    steps = _steps(F.coalesce(F.col(text_column), F.lit("")), shingle_words)
    marked = docs
    for step, column in steps.items():
        marked = marked.withColumn(name if step == "fingerprint" else step, column)
    return marked.drop(*[s for s in steps if s != "fingerprint"])


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of shingles that two fingerprinted texts have in common, 0 to 1."""
    equal = F.size(F.array_compact(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: F.when(x == y, 1))))
    chance = 1 / len(DIGITS)
    return F.greatest(F.lit(0.0), (equal / F.lit(float(BINS)) - chance) / (1 - chance))
