"""SQL expressions for amounts in cents. Sums use wide decimals so outliers cannot overflow."""


def widen_cents(cents: str) -> str:
    """Cast ``cents`` to a decimal wide enough for any sum of 64-bit amounts."""
    return f"CAST({cents} AS DECIMAL(38, 0))"


def total(cents: str) -> str:
    """Return the exact sum of the non-null values, or null if there are none."""
    return f"sum({widen_cents(cents)})"


def sum_or_zero(cents: str) -> str:
    """Return the exact sum of the non-null values, or 0 if there are none."""
    return f"coalesce({total(cents)}, 0)"


def as_cents(cents: str) -> str:
    """Cast an exact sum to BIGINT; null on overflow."""
    return f"try_cast({cents} AS BIGINT)"


def sum_as_bigint(number: str) -> str:
    """Return the sum of the non-null values as BIGINT, or 0 if there are none."""
    return as_cents(sum_or_zero(number))


def as_currency(cents: str) -> str:
    """Convert cents to currency units without losing precision."""
    return f"(CAST({cents} AS DECIMAL(35, 0)) * 0.01)"
