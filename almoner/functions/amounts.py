"""Exact arithmetic on DECIMAL(38, 9) amounts."""


def subtract_exact(amount: str, other: str) -> str:
    """Subtract ``other`` from ``amount`` without precision loss, returning null on overflow.

    Spark's built-in subtraction rounds off the ninth decimal place to make room for a carry.
    """

    def to_unscaled(value: str) -> str:
        return f"CAST(replace(format_number({value}, '0.000000000'), '.') AS DECIMAL(38, 0))"

    unscaled_diff = f"try_subtract({to_unscaled(amount)}, {to_unscaled(other)})"
    return f"try_cast(CAST({unscaled_diff} AS STRING) || 'E-9' AS DECIMAL(38, 9))"
