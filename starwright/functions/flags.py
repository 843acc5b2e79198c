"""Row-level data quality flags with severity levels, and their summary columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR = "ERROR"
WARNING = "WARNING"
INFO = "INFO"
SEVERITIES = (ERROR, WARNING, INFO)


@dataclass(frozen=True, eq=False)
class Flag:
    """A row-level data quality flag. A null condition does not raise the flag."""

    name: str
    severity: str
    condition: Column

    @property
    def raised(self) -> Column:
        """The condition with null coalesced to false."""
        return F.coalesce(self.condition, F.lit(False))


def flag_names(flags: Sequence[Flag]) -> Column:
    """Return the names of the raised flags joined by ``|``, or an empty string if none are raised."""
    return F.concat_ws("|", *(F.when(flag.condition, flag.name) for flag in flags))


def flag_counts(flags: Sequence[Flag]) -> dict[str, Column]:
    """Return ``errors`` and ``warnings`` columns that count each row's raised flags by severity."""
    return {
        name: sum(
            (flag.raised.cast("int") for flag in flags if flag.severity == severity),
            F.lit(0),
        )
        for name, severity in (("errors", ERROR), ("warnings", WARNING))
    }


def pass_or_fail(affected_count: Column) -> Column:
    """Return PASS if the count is zero, FAIL if it is positive, and null if it is null."""
    return F.when(affected_count == 0, "PASS").when(affected_count > 0, "FAIL")
