"""Expressions for parsing, validating and rounding numbers."""

from airstrata.functions.sql import INFINITY, double, text

# An ASCII decimal with optional sign, exponent and surrounding spaces. A plain cast is too
# permissive: it also accepts values such as '12d' and 'NaN'.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_BIGINT_UPPER_BOUND = double(2**63)
_INTEGRAL_DOUBLE_THRESHOLD = double(2**52)


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Null input yields null."""
    return f"({value} > -{INFINITY} AND {value} < {INFINITY})"


def fits_bigint(value: str) -> str:
    """Check whether a double is within the bigint range after truncation."""
    return f"({value} >= -{_BIGINT_UPPER_BOUND} AND {value} < {_BIGINT_UPPER_BOUND})"


def parse_decimal(field: str) -> str:
    """Parse a decimal string as a double, or null if it is invalid. Overflow yields an infinity."""
    return f"CASE WHEN {field} RLIKE {text(_DECIMAL_PATTERN)} THEN try_cast({field} AS double) END"


def to_bigint(value: str) -> str:
    """Cast a double to bigint, truncating toward zero. Out-of-range values become null."""
    return f"CASE WHEN {fits_bigint(value)} THEN bigint({value}) END"


def truncate(value: str) -> str:
    """Truncate a double of any magnitude toward zero, preserving its type."""
    return f"if(abs({value}) < {_INTEGRAL_DOUBLE_THRESHOLD}, double(bigint({value})), {value})"


def round_down(value: str, width: float) -> str:
    """Round a double of any magnitude down to a multiple of ``width``."""
    may_have_fraction = f"abs({value} / {double(width)}) < {_INTEGRAL_DOUBLE_THRESHOLD}"
    return (
        f"if({may_have_fraction}, {bin_index(value, width)} * {double(width)}, {value})"
    )


def bin_index(value: str, width: float) -> str:
    """Return the index of the bin containing ``value``. Bin 0 starts at zero."""
    if width <= 0:
        raise ValueError(f"a bin width must be positive, not {width}")
    return f"floor({value} / {double(width)})"


def bin_index_or_null(value: str, width: float) -> str:
    """Return the bin index, or null on bigint overflow, where ``bin_index`` would saturate."""
    return f"if({fits_bigint(f'({value} / {double(width)})')}, {bin_index(value, width)}, NULL)"
