"""Array expressions whose cost stays close to linear on very long documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    strides = F.lit([1 << bit for bit in range(31)])
    return let(
        numbers,
        lambda values: F.aggregate(
            F.filter(strides, lambda s: s < F.size(values)), values, add_shifted
        ),
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (``start``, ``end``) spans into a sorted array. Ends are exclusive."""

    def merge(starts: Column, ends: Column) -> Column:
        run_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        run_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            run_starts,
            run_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    merged = let(
        bounds,
        lambda sorted_bounds: merge(sorted_bounds["starts"], sorted_bounds["ends"]),
    )
    return F.coalesce(merged, F.array())


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of the spans, which must not overlap."""
    return total(F.transform(spans, lambda span: span["end"] - span["start"]))
