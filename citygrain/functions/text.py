"""Parse numbers, codes and coordinates from raw strings, returning null for malformed input.

Every cast is guarded by a pattern. A bare ``try_cast`` accepts ``nan``, ``1d`` and ``0x1p3``, and
incurs exception overhead on each row that it rejects.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citygrain.functions.numbers import is_finite

_DECIMAL = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER = r"^ *[+-]?[0-9]+ *\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite number with ``.`` as the decimal separator, ignoring surrounding spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & is_finite(number), number)


def parse_decimal_comma(text: Column) -> Column:
    """Parse a finite number with a decimal comma or point: ``' 12,5 '`` gives 12.5."""
    return parse_decimal(F.replace(text, F.lit(","), F.lit(".")))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, ignoring surrounding spaces."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def first_integer(text: Column | str) -> Column:
    """Extract the first sequence of ASCII digits as an integer: ``'Ville 11e'`` gives 11."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("int")


def parse_two_digits(code: Column | str, start: int) -> Column:
    """Parse two characters of ``code`` as an integer; null unless both are digits.

    ``start`` is 1-based, or counts from the end when negative.
    """
    chars = F.substring(code, start, 2)
    is_numeric = F.substring(chars, 1, 1).between("0", "9") & F.substring(
        chars, 2, 1
    ).between("0", "9")
    return F.when(is_numeric, chars.try_cast("int"))


def parse_lat_lon(text: Column | str) -> dict[str, Column]:
    """Parse ``"lat, lon"`` into ``latitude`` and ``longitude`` columns, ignoring extra fields."""
    # substring_index works on bytes, whereas split_part would compile a regex for every row.
    lat_text = F.substring_index(text, ",", 1)
    lon_text = F.substring_index(
        F.substring_index(F.concat(text, F.lit(",")), ",", 2), ",", -1
    )
    return {"latitude": parse_decimal(lat_text), "longitude": parse_decimal(lon_text)}


def split_list(text: Column | str) -> Column:
    """Split a ``|``-delimited field into an array, returning an empty array for null."""
    return F.coalesce(F.split(text, r"\|"), F.array().cast("array<string>"))


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"
