"""Column expressions for cell text: stripping, numbers, display styles, codes.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation (or the interpreted higher-order function evaluator for the
array helpers) without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that Python's str.isspace() accepts, as a Java regex class: ASCII
# controls tab..CR, the separators U+001C..U+001F, space, NEL, NBSP, OGHAM
# SPACE MARK, U+2000..U+200A, LINE/PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM
# MATHEMATICAL SPACE and IDEOGRAPHIC SPACE. U+200B (zero-width space) is not one.
WS_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WS_RUN = WS_CLASS + "+"
# The same characters as a string, for trimming.
WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# A plain decimal literal: optional sign, digits with an optional fraction (or
# a fraction alone), optional exponent. Rejects '1,5', '1_000', NaN, Infinity.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

DECIMAL = T.DecimalType(38, 18)
# Operand type for exact addition: two decimal(37,18) add to decimal(38,18)
# without Spark dropping a fractional digit to make room.
DECIMAL_ADD = T.DecimalType(37, 18)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace (Python's str.strip())."""
    return F.btrim(col_(c), F.lit(WS_CHARS))


def clean_text(c) -> Column:
    """Stripped text, NULL when nothing remains."""
    return F.nullif(strip_ws(c), F.lit(""))


def has_text(c) -> Column:
    """True when the value is non-empty after stripping (NULL counts as empty)."""
    return F.coalesce(F.length(strip_ws(c)) > 0, F.lit(False))


def is_plain_decimal(c) -> Column:
    return col_(c).rlike(PLAIN_DECIMAL)


def text_to_decimal(c) -> Column:
    """Plain numeric text (already stripped) as decimal(38,18), half-even; otherwise NULL.

    The cast rounds halves away from zero. That differs only for an exact half
    after an even 18th digit, which is cut off first.
    """
    c = col_(c)
    # Only texts of 20 characters and more can have a 19th decimal place.
    even = F.when(F.length(c) < 20, c).otherwise(F.regexp_replace(c, r"(\.[0-9]{17}[02468])50*$", "$1"))
    return F.when(is_plain_decimal(c), even.try_cast(DECIMAL))


def is_formula(cell: Column) -> Column:
    """A formula cell: kind 'formula', or any text that starts with '='."""
    return (cell.getField("kind") == "formula") | cell.getField("text").startswith("=")


def cell_number(cell: Column) -> Column:
    """Value of a non-formula cell: number cells and plain numeric text, else NULL."""
    text = cell.getField("text")
    kind = cell.getField("kind")
    # Nearly all numbers stand without white space, whose removal takes longer than the rest.
    number = F.when(text.rlike(r"^[-+.0-9eE]+\z"), text_to_decimal(text)).otherwise(text_to_decimal(strip_ws(text)))
    return F.when(kind.isin("number", "text") & ~is_formula(cell), number).otherwise(F.lit(None).cast(DECIMAL))


def words(c) -> Column:
    """Split on runs of Unicode whitespace, dropping empty pieces."""
    return F.filter(F.split(col_(c), WS_RUN), lambda w: w != "")


def _styled(c, ab_spelling: str) -> Column:
    def word(w: Column) -> Column:
        capitalized = F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
        return F.when(F.lower(w) == "ab", F.lit(ab_spelling)).otherwise(capitalized)

    # A single word needs no splitting.
    styled = F.when(col_(c).rlike(WS_CLASS), F.array_join(F.transform(words(c), word), " ")).otherwise(word(col_(c)))
    return F.nullif(styled, F.lit(""))


def name_style(c) -> Column:
    """Each word capitalized, whitespace collapsed, the word 'ab' written 'AB'."""
    return _styled(c, "AB")


def sku_style(c) -> Column:
    """As name_style, but the word 'ab' is written 'Ab' (faceted SKUs)."""
    return _styled(c, "Ab")


def normalize_size(c) -> Column:
    """Stripped size label with '*' replaced by 'x' ('7*12' -> '7x12')."""
    return F.translate(strip_ws(c), "*", "x")


def blank_to_null(c) -> Column:
    """Empty string to NULL; whitespace is kept."""
    return F.nullif(col_(c), F.lit(""))


# --- dictionary codes -------------------------------------------------------


def _code_digits(c) -> Column:
    """The code without one trailing '+', when what remains is all digits."""
    body = F.regexp_replace(col_(c), r"\+$", "")
    return F.when(body.rlike("^[0-9]+$"), body)


def code_number(c) -> Column:
    """Numeric part of a code: drop one trailing '+', read digits, else 0."""
    digits = _code_digits(c)
    return F.coalesce(digits.try_cast(T.LongType()), F.lit(0).cast(T.LongType()))


def code_display(c) -> Column:
    """Digits padded to three with the '+' kept ('7' -> '007', '52+' -> '052+')."""
    c = col_(c)
    digits = _code_digits(c)
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(3)), "0")
    plus = F.when(c.endswith("+"), F.lit("+")).otherwise(F.lit(""))
    return F.when(digits.isNotNull(), F.concat(padded, plus)).otherwise(c)


def column_index(letters: Column) -> Column:
    """Spreadsheet column letters to a zero-based index (A = 0, any case)."""
    idx = F.aggregate(
        F.split(F.upper(letters), ""),
        F.lit(0).cast(T.LongType()),
        lambda acc, ch: acc * 26 + (F.ascii(ch) - 64),
    )
    # Price lists rarely go beyond column Z, whose index takes no loop.
    return F.when(F.length(letters) == 1, F.ascii(F.upper(letters)) - 65).when(F.length(letters) <= 6, (idx - 1).cast(T.IntegerType()))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is evaluated once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Adds columns whose expressions are evaluated once for each row.

    Spark would repeat a plain column's expression in every filter on it and,
    often, in every later use, which is slow for parsed formulas. A projection
    evaluates them, as Spark compiles it, and the generator only keeps filters above it.
    """
    held = df.select("*", F.struct(*[c.alias(name) for name, c in columns.items()]).alias("_once"))
    return held.select("*", F.inline(F.array("_once"))).drop("_once")
