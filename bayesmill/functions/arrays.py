"""Array column expressions that sum up a row's values where they are, without exploding them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF = 1 << 31  # numbers are stored above this offset in the lower half of a long, so that they sort within their key


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def runs(items: Column, key: Callable[[Column], Column], build: Callable[[Column, Column, Column], Column]) -> Column:
    """``build(items, start, length)`` for each run of equal keys, which aren't null, in a sorted array."""

    def found(a: Column) -> Column:
        n = F.size(a)
        edge = lambda i: ~key(F.get(a, i)).eqNullSafe(key(F.get(a, i - 1)))  # beyond either end there is null
        return let(F.filter(F.sequence(F.lit(0), n), edge), lambda edges: F.transform(
            F.slice(edges, 1, F.greatest(F.size(edges) - 1, F.lit(0))), lambda start, i: build(a, start, F.get(edges, i + 1) - start)))

    return let(items, found)


def counted(terms: Column) -> Column:
    """Distinct terms of an array with their numbers: an array of (term, n), in term order."""
    return runs(F.sort_array(terms), lambda t: t, lambda a, start, length: F.struct(
        F.get(a, start).alias("term"), length.cast("long").alias("n")))


def summed(items: Column, key: Callable[[Column], Column], weight: Callable[[Column], Column]) -> Column:
    """Absolute sums of the items' weights for each key: an array of (idx, value), in key order.

    Keys must be at least 0, and keys and sums must fit in 32 bits with sign.
    """
    placed = F.transform(items, lambda x: F.shiftleft(key(x).cast("long"), 32) + weight(x) + F.lit(HALF))
    weight_in = lambda x: x.bitwiseAND(F.lit(2 * HALF - 1)) - F.lit(HALF)
    total = lambda a, start, length: F.when(length == 1, weight_in(F.get(a, start))).otherwise(F.aggregate(
        F.slice(a, start + 1, length), F.lit(0).cast("long"), lambda t, x: t + weight_in(x)))  # most keys have one item
    return runs(F.sort_array(placed), lambda x: F.shiftright(x, 32), lambda a, start, length: F.struct(
        F.shiftright(F.get(a, start), 32).alias("idx"), F.abs(total(a, start, length)).alias("value")))
