"""Evaluation of same-row arithmetic formulas in sew-on price lists.

Those sheets use ``+ - * /``, unary signs, parentheses and ``ROUND(x[, n])``
over cells of the same row. Nearly all formulas have two operands, such as
``=F5-G5``: these are evaluated with built-in Spark functions
(`two_operand_value`). Spark cannot evaluate any other expression stored in a
column, so rows that hold one are sent to Python (others pass NULL).

A formula is first read completely into steps for a stack machine; one that
doesn't follow the grammar has no steps and is NULL, whatever it would divide by.
The steps then run on decimals of 28 significant digits, half-even:

* a reference (letters, then a row number that is ignored) puts the value of
  that column on the stack: a number, numeric text, or the result of its own
  formula; anything else, NULL included, is 0;
* a formula that refers to a column already followed to reach it is NULL;
* ``ROUND`` rounds half away from zero, and 0/0 makes the formula NULL;
* any other division by zero fails the cell, and with it the whole file.
"""

from __future__ import annotations

import operator
import re
import sys
from contextlib import suppress
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal, InvalidOperation, Overflow, localcontext
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetflow.functions.text import DECIMAL, column_index, computed_once, is_formula, with_value

# Ship this module's code with the UDFs, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRECISION = Context(prec=28, rounding=ROUND_HALF_EVEN)
# Stored values keep 18 fractional digits (decimal(38,18)).
STORED = Decimal("1e-18")
WIDE = Context(prec=60)

NUMERIC_TEXT = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
LEXEME = re.compile(
    r"(?P<number>(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)(?![A-Za-z0-9_.])"
    r"|(?P<round>[Rr][Oo][Uu][Nn][Dd]\s*\()"
    r"|(?P<column>[A-Za-z]+)[0-9]+(?![A-Za-z0-9_(.])"
    r"|(?P<sign>[-+*/(),])"
)
BINDS = {"+": 1, "-": 1, "*": 2, "/": 2, "plus": 3, "minus": 3}
APPLY = {"+": operator.add, "-": operator.sub, "*": operator.mul}


class DividedByZero(Exception):
    """A number other than zero was divided by zero."""


def column_number(letters: str) -> int:
    """Spreadsheet column letters to a zero-based index (A = 0)."""
    index = 0
    for letter in letters.upper():
        index = index * 26 + ord(letter) - 64
    return index - 1


@lru_cache(maxsize=10_000)
def steps(formula: str) -> tuple | None:
    """The stack machine's steps for the text after '='; None if it isn't a formula of this dialect."""
    out: list[tuple] = []
    waiting: list[str] = []  # operators and opened parentheses; "ROUND,": its second argument has begun
    operand_next, at, end = True, 0, len(formula.rstrip())

    def settle(least: int) -> None:
        while waiting and BINDS.get(waiting[-1], 0) >= least:
            out.append((waiting.pop(), None))

    if formula[:1].isspace():
        return None
    while at < end:
        if formula[at].isspace():
            at += 1
            continue
        if not (found := LEXEME.match(formula, at)):
            return None
        at, kind, text = found.end(), found.lastgroup, found[found.lastgroup]
        if operand_next:
            if kind == "number":
                out.append(("number", Decimal(text)))
            elif kind == "column":
                out.append(("column", column_number(text)))
            elif kind == "round" or text == "(":
                waiting.append("ROUND" if kind == "round" else "(")
                continue
            elif text in "+-":
                waiting.append("plus" if text == "+" else "minus")
                continue
            else:
                return None
            operand_next = False
        elif kind != "sign" or text == "(":
            return None
        elif text in "+-*/":
            settle(BINDS[text])
            waiting.append(text)
            operand_next = True
        else:
            settle(1)
            opened = waiting.pop() if waiting else None
            if text == ",":
                if opened != "ROUND":
                    return None
                waiting.append("ROUND,")
                operand_next = True
            elif opened is None:
                return None
            elif opened != "(":
                out.append(("round", opened == "ROUND,"))
    settle(1)
    return tuple(out) if out and not operand_next and not waiting else None


class Row:
    """The cells of one row, whose formulas can be evaluated."""

    def __init__(self, kinds: list, texts: list):
        self.kinds, self.texts = kinds, texts
        #: Results so far. They depend on the columns followed only where these can be met again.
        self.known: dict[tuple[int, frozenset[int]], Decimal | DividedByZero | None] = {}
        self.reach: dict[int, frozenset[int]] = {}

    def holds_formula(self, column: int) -> bool:
        text = self.texts[column] if column < len(self.texts) else None
        return text is not None and (self.kinds[column] == "formula" or text.startswith("="))

    def followed(self, column: int) -> set[int]:
        """The columns that the column's formula refers to; none if it has no formula."""
        program = steps(self.texts[column].removeprefix("=")) if self.holds_formula(column) else None
        return {value for kind, value in program or () if kind == "column"}

    def reachable(self, column: int) -> frozenset[int]:
        """All columns that a formula leads to, directly or through others."""
        if column not in self.reach:
            seen: set[int] = set()
            ahead = self.followed(column)
            while ahead:
                one = ahead.pop()
                seen.add(one)
                ahead |= self.followed(one) - seen
            self.reach[column] = frozenset(seen)
        return self.reach[column]

    def read(self, column: int, path: tuple[int, ...]) -> Decimal:
        """What a reference to the column stands for; `path` are the columns followed so far."""
        if self.holds_formula(column):
            return self.result(column, path) or Decimal(0)
        text = self.texts[column] if column < len(self.texts) else None
        if text is not None and self.kinds[column] in ("number", "text") and NUMERIC_TEXT.fullmatch(text.strip()):
            return Decimal(text.strip())
        return Decimal(0)

    def result(self, column: int, path: tuple[int, ...] = ()) -> Decimal | None:
        """The value of the column's formula; raises DividedByZero if it fails. Each is evaluated once."""
        key = column, self.reachable(column).intersection(path)
        if key not in self.known:
            try:
                self.known[key] = self.evaluate(column, path)
            except DividedByZero as failed:
                self.known[key] = failed
        value = self.known[key]
        if isinstance(value, DividedByZero):
            raise value
        return value

    def settle(self, column: int) -> None:
        """Evaluate what a formula leads to before the formula itself, so that long chains need no deep recursion."""
        for one in sorted(self.reachable(column), key=lambda c: len(self.reachable(c))):
            if self.holds_formula(one) and one not in self.reachable(one):
                with suppress(DividedByZero):
                    self.result(one)

    def evaluate(self, column: int, path: tuple[int, ...]) -> Decimal | None:
        program = steps(self.texts[column].removeprefix("="))
        if program is None or any(kind == "column" and value in path for kind, value in program):
            return None
        stack: list[Decimal | None] = []
        with localcontext(PRECISION):
            for kind, value in program:
                try:
                    if kind == "number":
                        stack.append(value)
                    elif kind == "column":
                        stack.append(self.read(value, (*path, value)))
                    elif kind in ("plus", "minus"):
                        last = stack.pop()
                        stack.append(last if last is None else +last if kind == "plus" else -last)
                    elif kind == "round":
                        places = stack.pop() if value else Decimal(0)
                        last = stack.pop()
                        known = places is not None and last is not None
                        stack.append(last.quantize(Decimal(1).scaleb(-int(places)), rounding=ROUND_HALF_UP) if known else None)
                    else:
                        right, left = stack.pop(), stack.pop()
                        if left is None or right is None:
                            stack.append(None)
                        elif kind != "/":
                            stack.append(APPLY[kind](left, right))
                        elif right:
                            stack.append(left / right)
                        elif left:
                            raise DividedByZero
                        else:
                            stack.append(None)
                except (InvalidOperation, Overflow):  # beyond what 28 digits or the exponent can hold
                    stack.append(None)
        return stack[0]


def evaluate_row(kinds: list, texts: list, positions: list[int]) -> tuple[list, list]:
    """Evaluate the formula cells of one row at the given positions.

    Returns two lists aligned to ``positions``: the value as text rounded to
    18 places (or None) and whether the formula fails on division by zero
    (None where there is no formula).
    """
    row, values, fails = Row(kinds, texts), [], []
    for position in positions:
        value = failed = None
        if row.holds_formula(position):
            row.settle(position)
            try:
                value, failed = row.result(position), False
            except DividedByZero:
                failed = True
        if value is not None:
            try:
                value = format(value.quantize(STORED, ROUND_HALF_EVEN, WIDE), "f")
            except InvalidOperation:
                value = None
        values.append(value)
        fails.append(failed)
    return values, fails


def arithmetic_formula_values(kinds: Column, texts: Column, positions: list[int]) -> Column:
    """Struct (values array<string>, fails array<boolean>) aligned to positions.

    ``kinds`` and ``texts`` are the row's cell kinds and texts; pass NULL for
    rows without formulas so that they cost nothing in Python.
    """
    pos = list(positions)

    @F.pandas_udf(
        T.StructType(
            [
                T.StructField("values", T.ArrayType(T.StringType())),
                T.StructField("fails", T.ArrayType(T.BooleanType())),
            ]
        )
    )
    def _evaluate(k: pd.Series, t: pd.Series) -> pd.DataFrame:
        out_values, out_fails = [], []
        for kk, tt in zip(k, t):
            if tt is None or kk is None:
                out_values.append(None)
                out_fails.append(None)
                continue
            v, f = evaluate_row(list(kk), list(tt), pos)
            out_values.append(v)
            out_fails.append(f)
        return pd.DataFrame({"values": out_values, "fails": out_fails})

    return _evaluate(kinds, texts)


_OPERAND = r"([A-Za-z]+[0-9]+|[0-9]{1,9}(?:\.[0-9]{1,5})?)"
TWO_OPERANDS = rf"^={_OPERAND}\s*([-+*])\s*{_OPERAND}\s*$"
# Numbers of up to 14 digits: sums and products of two are exact, here as with 28 digits.
SHORT_NUMBER = r"^[+-]?[0-9]{1,9}(\.[0-9]{1,5})?$"


def two_operand_value(cells: Column, position: int) -> Column:
    """The value of a formula that adds, subtracts or multiplies two cells or numbers.

    NULL where the cell holds anything else, or refers to a formula or to a number
    that needs more digits; such rows are for `evaluate_row`.
    """
    text = F.get(cells, position).getField("text")

    def stated(token: Column) -> Column:
        """Kind and text of what an operand stands for: a number, or a cell."""
        letters = F.regexp_extract(token, r"^([A-Za-z]*)", 1)
        number = F.struct(F.lit("number").alias("kind"), token.alias("text"))
        # A number has no letters, and a missing cell neither kind nor text.
        cell = with_value(letters, lambda x: F.when(x != "", F.get(cells, column_index(x))))
        return F.when(token.rlike("^[0-9]"), number).otherwise(
            with_value(cell, lambda c: F.struct(c.getField("kind").alias("kind"), c.getField("text").alias("text")))
        )

    def amount(operand: Column) -> Column:
        kind, shown = operand.getField("kind"), operand.getField("text")
        nothing = shown.isNull() | ~kind.isin("number", "text", "formula") & ~shown.startswith("=")
        return F.when(nothing, 0).when(shown.rlike(SHORT_NUMBER), shown.try_cast("decimal(14,5)")).cast("decimal(14,5)")

    def total(read: Column) -> Column:
        left, right, sign = (read.getField(x) for x in ("left", "right", "sign"))
        return F.when(sign == "*", left * right).otherwise(left + F.when(sign == "-", F.negative(right)).otherwise(right)).cast(DECIMAL)

    left, right = (with_value(stated(F.regexp_extract(text, TWO_OPERANDS, group)), amount) for group in (1, 3))
    read = F.struct(left.alias("left"), right.alias("right"), F.regexp_extract(text, TWO_OPERANDS, 2).alias("sign"))
    return F.when(text.rlike(TWO_OPERANDS), with_value(read, total))


def with_arithmetic_values(rows: DataFrame, positions: list[int]) -> DataFrame:
    """Adds formula_values and formula_fails, aligned to ``positions``; NULL where there is no formula."""
    cells = F.col("cells")
    short = F.array(*[F.when(is_formula(F.get(cells, p)), two_operand_value(cells, p)) for p in positions])
    rows = computed_once(rows, {"_short": short})
    other = F.lit(False)
    for k, p in enumerate(positions):
        other = other | F.coalesce(is_formula(F.get(cells, p)), F.lit(False)) & F.get("_short", F.lit(k)).isNull()
    kinds, texts = F.transform(cells, lambda c: c.getField("kind")), F.transform(cells, lambda c: c.getField("text"))
    rows = rows.withColumn("_long", arithmetic_formula_values(F.when(other, kinds), F.when(other, texts), positions))

    def value(k: int) -> Column:
        return F.coalesce(F.get("_short", F.lit(k)), F.get("_long.values", F.lit(k)).try_cast(DECIMAL))

    def fails(k: int, p: int) -> Column:
        return F.when(is_formula(F.get(cells, p)), F.coalesce(F.get("_long.fails", F.lit(k)), F.lit(False)))

    results = {
        "formula_values": F.array(*[value(k) for k in range(len(positions))]),
        "formula_fails": F.array(*[fails(k, p) for k, p in enumerate(positions)]),
    }
    return rows.withColumns(results).drop("_short", "_long")
