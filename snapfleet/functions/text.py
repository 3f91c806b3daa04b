"""String expressions for defaults, lists, pattern matching and human-readable sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Units larger than a byte for each base, in ascending order.
_SIZE_UNITS = {
    1024: ("KiB", "MiB", "GiB", "TiB", "PiB", "EiB"),
    1000: ("kB", "MB", "GB", "TB", "PB", "EB"),
}


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def first_matching_label(otherwise: str | None = None, **conditions: Column) -> Column:
    """Return the name of the first true condition, or `otherwise` if none is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(otherwise))


def joined(values: Column | str, separator: str = ",") -> Column:
    """Sort an array's non-null values in binary order and join them with `separator`."""
    return F.array_join(F.sort_array(values), separator)


def byte_length(value: Column | str) -> Column:
    """Return the byte length of binary data or UTF-8 text, as a bigint to avoid overflow in sums."""
    return F.octet_length(value).cast("bigint")


def matches_pattern(text: Column | str, pattern: Column | str) -> Column:
    """Apply SQL `LIKE` with no escape character. A null or empty pattern matches everything."""
    escaped_pattern = F.replace(null_if_empty(pattern), F.lit("\\"), F.lit("\\\\"))
    return F.coalesce(F.like(text, escaped_pattern), F.lit(True))


def format_byte_size(n_bytes: Column, base: int = 1024) -> Column:
    """Format a byte count as a size such as `1.2 KiB`, rounding half to even at one decimal place."""
    units = _SIZE_UNITS[base]
    unit_sizes = F.lit([base**power for power in range(1, len(units) + 1)])
    power = F.size(F.filter(unit_sizes, lambda size: size <= n_bytes))
    unit_size = F.try_element_at(unit_sizes, power)
    # Use integer arithmetic, since doubles cannot distinguish exact ties from near ties above 2**53.
    scaled = n_bytes.cast("decimal(20, 0)") * 10
    remainder = scaled % unit_size
    quotient = ((scaled - remainder) / unit_size).cast("bigint")
    tenths = quotient + (remainder * 2 + quotient % 2 > unit_size).cast("bigint")
    formatted = F.regexp_replace(tenths.cast("string"), r".\z", ".$0")
    return F.when(n_bytes < base, F.concat(n_bytes.cast("string"), F.lit(" B"))).when(
        n_bytes >= base,
        F.concat(formatted, F.lit(" "), F.try_element_at(F.lit(list(units)), power)),
    )
