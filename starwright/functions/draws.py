"""Deterministic pseudorandom values.

Each value is derived from a hash of the seed, a stream name (``purpose``) and the row key. Unlike ``rand``,
the result is stable across repartitioning and task retries.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_DOUBLE_BITS = 53


@dataclass(frozen=True, eq=False)
class Draw:
    """A random stream with one value per row key. ``draw["purpose"]`` derives an independent substream."""

    seed: int
    key: Column
    purpose: str = ""

    def __getitem__(self, purpose: str) -> "Draw":
        return replace(self, purpose=f"{self.purpose}/{purpose}")

    def for_key(self, key: Column) -> "Draw":
        """Return the same random stream evaluated for a different row key."""
        return replace(self, key=key)

    def _bits(self) -> Column:
        stream_seed = hashlib.blake2b(
            f"{self.seed}{self.purpose}".encode(), digest_size=8
        ).digest()
        return F.xxhash64(
            F.lit(int.from_bytes(stream_seed, "big", signed=True)), self.key
        )

    def uniform(self) -> Column:
        """Sample a double uniformly from [0, 1)."""
        return F.shiftrightunsigned(self._bits(), 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )

    def chance(self, rate: float) -> Column:
        """Return true with probability ``rate``."""
        _check_rates([rate])
        return self.uniform() < rate

    def one_of(
        self, options: Sequence[tuple[float, Column]], otherwise: Column
    ) -> Column:
        """Sample from ``(probability, value)`` pairs, assigning the remaining probability to ``otherwise``."""
        rates = [rate for rate, _ in options]
        _check_rates(rates)
        sample = self.uniform()
        case_expr = F.when(F.lit(False), otherwise)
        for threshold, (_, value) in zip(accumulate(rates), options):
            case_expr = case_expr.when(sample < threshold, value)
        return case_expr.otherwise(otherwise)

    def integer(self, low: int | Column, high: int | Column) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return F.pmod(self._bits(), F.lit(high - low + 1)) + low

    def decimal(self, low: Decimal, high: Decimal, places: int = 2) -> Column:
        """Sample a decimal with scale ``places`` between ``low`` and ``high``, inclusive."""
        unscaled = self.integer(int(low.scaleb(places)), int(high.scaleb(places)))
        return unscaled.cast("decimal(15,0)") * F.lit(Decimal(1).scaleb(-places))

    def choice(self, options: Sequence[str]) -> Column:
        """Sample uniformly from ``options``."""
        return F.lit(list(options))[self.integer(0, len(options) - 1)]

    def day(self, start: date, end: date) -> Column:
        """Sample a date between ``start`` and ``end``, inclusive."""
        return F.date_add(
            F.lit(start),
            self.integer(0, _count_days_inclusive(start, end) - 1).cast("int"),
        )

    def time(self, start: date, end: date) -> Column:
        """Sample a ``timestamp_ntz`` with second precision on a date between ``start`` and ``end``, inclusive."""
        seconds = self.integer(
            0, _count_days_inclusive(start, end) * _SECONDS_PER_DAY - 1
        )
        return F.lit(start).cast("timestamp_ntz") + seconds.cast("interval second")


def _count_days_inclusive(start: date, end: date) -> int:
    if end < start:
        raise ValueError(f"The period from {start} to {end} is empty")
    return (end - start).days + 1


def _check_rates(rates: Sequence[float]) -> None:
    if any(rate < 0 for rate in rates) or round(sum(rates), 12) > 1:
        raise ValueError(
            f"Rates must not be negative or add up to more than 1, got {rates}"
        )
