"""Rolling sums and covariances over a ticker's last n bars, at a cost independent of n.

Spark re-aggregates a sliding frame for every row, whereas running totals cost O(1) per row.
Floating-point totals would accumulate error, so volatility would not return to exactly zero for a
constant price. All totals are therefore decimals or integers. Each result then depends only on its
window frame, and an incremental refresh is bit-identical to a full build.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, lit

from tickerloom.functions.windows import series_window, cumulative_window


def rolling_sums(
    df: DataFrame, name: str, value: Column, windows: Sequence[int]
) -> DataFrame:
    """Add ``<name>_total_<n>`` and ``<name>_count_<n>`` for an exact numeric, ignoring nulls."""
    running_window = cumulative_window()
    ticker_window = series_window()
    running_totals = {
        f"{name}_total": F.sum(coalesce(value, lit(0))).over(running_window),
        f"{name}_count": count(value).over(running_window),
    }
    rolling_totals = {
        f"{column}_{n}": col(column) - lag(column, n, 0).over(ticker_window)
        for column in running_totals
        for n in windows
    }
    return (
        df.withColumns(running_totals).withColumns(rolling_totals).drop(*running_totals)
    )


def rolling_covariances(
    df: DataFrame, specs: Mapping[str, tuple[str, str, int]], bound: float
) -> DataFrame:
    """Add a rolling sample covariance for each ``name: (x, y, window_size)`` in ``specs``.

    It is null with fewer than two values. Both columns must be null on the same rows and not exceed
    ``bound``, a power of two, in magnitude. Windows of up to 31 bars keep a precision of
    ``bound * 2**-52`` or better.
    """
    fixed_point = _FixedPoint.for_frames(
        max(window_size for _, _, window_size in specs.values()), bound
    )
    running_window = cumulative_window()
    ticker_window = series_window()
    encoded = {}
    lagged = {}
    totals = {}
    covariances = {}

    def register_totals(
        label: str, incoming_terms: Sequence[str], outgoing_terms: Sequence[str]
    ) -> list[str]:
        """Register running sums of incoming minus outgoing terms and return their column names."""
        names = [f"_{label}_{i}" for i in range(len(incoming_terms))]
        for name, incoming, outgoing in zip(names, incoming_terms, outgoing_terms):
            totals[name] = expr(
                f"sum(coalesce({incoming}, 0) - coalesce({outgoing}, 0))"
            ).over(running_window)
        return names

    for name, (x, y, window_size) in specs.items():
        incoming, outgoing, sums = {}, {}, {}
        for column in dict.fromkeys((x, y)):
            encoded_col = f"_{column}"
            lagged_col = f"_{column}_{window_size}"
            encoded[encoded_col] = expr(fixed_point.encode(column))
            lagged[lagged_col] = lag(encoded_col, window_size).over(ticker_window)
            incoming[column], outgoing[column] = fixed_point.digits(
                encoded_col
            ), fixed_point.digits(lagged_col)
            sums[column] = register_totals(
                f"{column}_{window_size}", incoming[column], outgoing[column]
            )
        products = register_totals(
            name,
            _long_multiply(incoming[x], incoming[y]),
            _long_multiply(outgoing[x], outgoing[y]),
        )
        (n,) = register_totals(
            f"{x}_count_{window_size}",
            [_not_null_flag_sql(f"_{x}")],
            [_not_null_flag_sql(f"_{x}_{window_size}")],
        )
        # Compute n * sum(xy) - sum(x) * sum(y) per digit to avoid catastrophic cancellation.
        numerator = [
            f"{n} * {sum_xy} - ({sum_x_sum_y})"
            for sum_xy, sum_x_sum_y in zip(products, _long_multiply(sums[x], sums[y]))
        ]
        covariances[name] = expr(
            f"try_divide({fixed_point.decode(numerator)}, {n} * ({n} - 1))"
        )

    for columns in (encoded, lagged, totals, covariances):
        df = df.withColumns(columns)
    return df.drop(*encoded, *lagged, *totals)


@dataclass(frozen=True)
class _FixedPoint:
    """Build SQL to encode doubles as integer multiples of ``unit``, in two digits of ``bits`` bits.

    The product of two encoded values would overflow a bigint, but products of their digits do not.
    """

    bits: int
    unit: float

    @classmethod
    def for_frames(cls, window_size: int, bound: float) -> "_FixedPoint":
        """Pick the highest precision at which ``window_size**2`` digit products fit in 62 bits."""
        bits = 31 - window_size.bit_length()
        return cls(bits, bound / 4**bits)

    def encode(self, value: str) -> str:
        return f"CAST(rint({value} / {self.unit}D) AS BIGINT)"

    def digits(self, number: str) -> list[str]:
        return [
            f"shiftright({number}, {self.bits})",
            f"({number} & {2**self.bits - 1})",
        ]

    def decode(self, product: Sequence[str]) -> str:
        """Return SQL that converts the three digits of a product to a double."""
        weights = [2 ** (self.bits * position) * self.unit**2 for position in (2, 1, 0)]
        return " + ".join(
            f"({digit}) * {weight}D" for digit, weight in zip(product, weights)
        )


def _long_multiply(x: Sequence[str], y: Sequence[str]) -> list[str]:
    """Return SQL for the long multiplication of two two-digit numbers, without carrying."""
    return [
        f"{x[0]} * {y[0]}",
        f"{x[0]} * {y[1]} + {x[1]} * {y[0]}",
        f"{x[1]} * {y[1]}",
    ]


def _not_null_flag_sql(column: str) -> str:
    return f"CAST({column} IS NOT NULL AS INT)"
