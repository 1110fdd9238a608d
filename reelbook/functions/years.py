"""Year ranges and bucketing."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, try_subtract, when


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive range of years from ``first`` to ``last``."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the period {self.first}-{self.last} ends before it starts"
            )

    @property
    def label(self) -> str:
        """A column name such as ``in_1990_2000``."""
        return f"in_{self.first}_{self.last}"

    @property
    def years(self) -> range:
        """All years in the period."""
        return range(self.first, self.last + 1)

    def holds(self, year_col: str) -> Column:
        """Return whether ``year_col`` falls within the period; null for a null year."""
        return col(year_col).between(self.first, self.last)


def in_any_period(year_col: str, periods: Iterable[Period]) -> Column:
    """Return whether any period contains the year, in a form that allows predicate pushdown."""
    return reduce(or_, (period.holds(year_col) for period in periods), lit(False))


def period_start(year_col: str, periods: Iterable[Period]) -> Column:
    """Return the start year of the first period that contains the year; null if none does."""
    return coalesce(*(when(period.holds(year_col), period.first) for period in periods))


def bucket(value: Column | str, width: int) -> Column:
    """Round the value down (towards negative infinity) to a multiple of ``width``."""
    return try_subtract(value, pmod(value, lit(width)))


def decade(year: Column | str) -> Column:
    """Return the first year of the decade, e.g. 1990 for 1999."""
    return bucket(year, 10)
