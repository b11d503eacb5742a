"""Numeric column expressions for missing values, binning and rounding."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log10, nanvl, rint, signum, try_divide, when


@dataclass(frozen=True)
class Bands:
    """Labelled bins between ascending edges. Bins are left-closed, or right-closed if ``include_upper`` is set."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    include_upper: bool = False

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError(
                "bands need strictly ascending edges, one more than labels"
            )

    def label(self, value: Column) -> Column:
        """Return the label of the bin containing ``value``, or null for null, NaN and out-of-range values."""
        below_edges = [
            value <= edge if self.include_upper else value < edge for edge in self.edges
        ]
        label_expr = when(below_edges[0], lit(None).cast("string"))
        for is_below, label in zip(below_edges[1:], self.labels):
            label_expr = label_expr.when(is_below, label)
        return label_expr


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return nanvl(value, lit(None))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(part * 100.0, total)


def log_price(price: Column) -> Column:
    """Return log10(price + 1), the scale used to chart and compare prices."""
    return log10(price + 1)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the scaled value half to even, matching NumPy. Used for profiling statistics."""
    return _round_scaled(value, decimals, rint)


def round_half_away(value: str, decimals: int) -> str:
    """Build SQL that rounds a SQL expression half away from zero. Used for warehouse views.

    Floating-point noise far below the last decimal place is rounded off first. It depends on the summation
    order of a mean, and would make a published value that lies on a tie vary between queries.
    """
    scale = 10.0**decimals
    return f"if(abs({value}) < {2.0**53 / scale}D, round(round(({value}) * {scale}D, 5)) / {scale}D, {value})"


def round_exact(value: Column, decimals: int) -> Column:
    """Round the exact binary value to at most 9 decimal places, matching Python's ``round``. Used for money.

    Scaling can turn a near tie into an exact tie. In that case the rounding error of the
    multiplication decides the direction. It is recovered exactly by scaling the high and low bits of
    the value separately (Dekker, 1971).
    """
    scale = 10.0**decimals
    high_bits = value.cast("float").cast("double")

    def round_to_integer(scaled: Column) -> Column:
        error = (high_bits * scale - scaled) + (value - high_bits) * scale
        is_tie = (F.abs(scaled - rint(scaled)) == 0.5).cast("double")
        return rint(scaled + is_tie * signum(error) * 0.5)

    return _round_scaled(value, decimals, round_to_integer)


def _round_scaled(
    value: Column, decimals: int, round_fn: Callable[[Column], Column]
) -> Column:
    """Scale, round to an integer and scale back. Values too large for that precision are left unchanged."""
    scale = 10.0**decimals
    return when(
        F.abs(value) < 2.0**53 / scale, round_fn(value * scale) / scale
    ).otherwise(value)
