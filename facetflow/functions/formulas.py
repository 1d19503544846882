"""Same-row formula evaluation with built-in Spark expressions.

The faceted layout's formulas only add and subtract signed literals and
references to other cells of the same row. That dialect is evaluated entirely
inside the JVM: each formula is split into terms once, then every formula cell
of the row is re-evaluated from the previous round's values inside a single
``aggregate`` loop. A row with n formula cells needs at most n rounds; cycles
never resolve and stay NULL, which is exactly the result of refusing to revisit
a column on the evaluation path.

The same fixed-point loop measures dependency depth for any formula text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from facetflow.functions.text import (
    DECIMAL,
    DECIMAL_ADD,
    cell_number,
    column_index,
    is_formula,
    text_to_decimal,
    with_value,
)

# A term: an optional sign followed by anything up to the next sign.
_TERM = r"([+-]?[^+-]+)"
# A reference body: column letters then a row number (the number is ignored).
_REF_BODY = r"^([A-Za-z]+)[0-9]+$"
# References anywhere inside a formula's text.
_REF_ANYWHERE = r"([A-Za-z]+)[0-9]+"


def formula_body(cell: Column) -> Column:
    """The formula text after its leading '='."""
    text = cell.getField("text")
    return F.when(text.startswith("="), F.substring(text, 2, 1 << 30)).otherwise(text)


def _parse_additive(cell: Column) -> Column:
    """Struct(isf, terms) with terms = array<struct(neg, ref, lit)>."""
    body = F.regexp_replace(formula_body(cell), " ", "")
    raw_terms = F.regexp_extract_all(body, F.lit(_TERM), 1)

    def term(t: Column) -> Column:
        neg = t.startswith("-")
        token = F.when(t.startswith("-") | t.startswith("+"), F.substring(t, 2, 1 << 30)).otherwise(t)
        letters = F.regexp_extract(token, _REF_BODY, 1)
        ref = F.when(letters != "", column_index(letters))
        lit = F.when(letters == "", text_to_decimal(token))
        return F.struct(neg.alias("neg"), ref.alias("ref"), lit.alias("lit"))

    isf = F.coalesce(is_formula(cell), F.lit(False))
    return F.struct(
        isf.alias("isf"),
        (body == "").alias("empty"),
        F.transform(raw_terms, term).alias("terms"),
    )


def _add(acc: Column, x: Column) -> Column:
    return (acc.try_cast(DECIMAL_ADD) + x.try_cast(DECIMAL_ADD)).try_cast(DECIMAL)


def additive_values(cells: Column) -> Column:
    """Per-position values of a row under the additive dialect.

    Non-formula cells give their number (number cells or plain numeric text).
    A formula is the exact signed sum of its terms; any NULL term, an empty
    body, or a cycle gives NULL.
    """
    parsed = F.transform(cells, _parse_additive)
    base = F.transform(
        cells, lambda c: F.when(~F.coalesce(is_formula(c), F.lit(False)), cell_number(c)).cast(DECIMAL)
    )
    n_formulas = F.size(F.filter(cells, lambda c: F.coalesce(is_formula(c), F.lit(False))))

    def evaluate(p: Column, values: Column) -> Column:
        term_value = lambda t: F.when(t.getField("ref").isNotNull(), F.get(values, t.getField("ref"))).otherwise(
            t.getField("lit")
        )
        total = F.aggregate(
            p.getField("terms"),
            F.lit(0).cast(DECIMAL),
            lambda acc, t: _add(
                acc,
                F.when(t.getField("neg"), F.negative(term_value(t))).otherwise(term_value(t)),
            ),
        )
        return F.when(p.getField("empty"), F.lit(None).cast(DECIMAL)).otherwise(total)

    # The parsed formulas ride along in the loop's accumulator, so each round
    # only re-adds terms and never re-parses the formula text.
    def round_(acc: Column, _step: Column) -> Column:
        values = acc.getField("v")
        return F.struct(
            acc.getField("p").alias("p"),
            F.transform(
                acc.getField("p"),
                lambda p, i: F.when(p.getField("isf"), evaluate(p, values)).otherwise(F.get(values, i)),
            ).alias("v"),
        )

    rounds = F.sequence(F.lit(1), F.greatest(n_formulas, F.lit(1)))
    start = F.struct(parsed.alias("p"), base.alias("v"))
    return F.when(n_formulas == 0, base).otherwise(
        F.aggregate(rounds, start, round_, lambda acc: acc.getField("v"))
    )


# The sum or difference of two cells, as nearly all formulas of price lists are.
_TWO_CELLS = r"^= *([A-Za-z])[0-9]+ *([+-]) *([A-Za-z])[0-9]+ *$"


def additive_value(cells: Column, position: int, every: Column | None = None) -> Column:
    """The value of the formula at ``position`` (see additive_values).

    Two cells that hold no formulas are added at once, without a look at the
    rest of the row. ``every`` is additive_values(cells), which takes seconds to
    put together: callers with several positions share it.
    """
    every = additive_values(cells) if every is None else every
    text = F.get(cells, position).getField("text")

    def cell(short: Column, at: int) -> Column:
        return F.get(cells, F.ascii(F.upper(F.substring(short, at, 1))) - 65)

    def operands(short: Column) -> Column:
        minus = F.substring(short, 2, 1) == "-"
        return F.struct(cell(short, 1).alias("left"), cell(short, 3).alias("right"), minus.alias("minus"))

    def value(two: Column) -> Column:
        left, right = two.getField("left"), two.getField("right")
        second = cell_number(right)
        signed = F.when(two.getField("minus"), F.negative(second)).otherwise(second)
        plain = two.isNotNull() & ~F.coalesce(is_formula(left) | is_formula(right), F.lit(False))
        return F.when(plain, _add(_add(F.lit(0).cast(DECIMAL), cell_number(left)), signed)).otherwise(F.get(every, position))

    two = F.when(text.rlike(_TWO_CELLS), with_value(F.regexp_replace(text, _TWO_CELLS, "$1$2$3"), operands))
    return with_value(two, value)


def dependency_depths(cells: Column) -> Column:
    """Per-position dependency depth of formula cells (NULL for cycles).

    Depth is 1 for a formula whose references hit no formula cell, else 1 plus
    the greatest depth among the referenced formula cells. Non-formula cells
    get NULL as well; use together with a formula test.
    """
    isf = F.transform(cells, lambda c: F.coalesce(is_formula(c), F.lit(False)))
    refs = F.transform(
        cells,
        lambda c: F.transform(
            F.regexp_extract_all(formula_body(c), F.lit(_REF_ANYWHERE), 1), lambda l: column_index(l)
        ),
    )
    # Referenced positions that hold formulas, per cell.
    formula_refs = F.transform(
        refs,
        lambda rs: F.filter(rs, lambda r: F.coalesce(F.get(isf, r), F.lit(False))),
    )
    n_formulas = F.size(F.filter(isf, lambda b: b))
    start = F.transform(
        formula_refs,
        lambda rs, i: F.when(F.get(isf, i) & (F.size(rs) == 0), F.lit(1)).cast(T.IntegerType()),
    )

    def round_(acc: Column, _step: Column) -> Column:
        depths = acc.getField("d")
        flags = acc.getField("f")

        def one(rs: Column, i: Column) -> Column:
            ds = F.transform(rs, lambda r: F.get(depths, r))
            known = F.forall(ds, lambda d: d.isNotNull())
            return F.when(
                F.get(flags, i) & known,
                (F.aggregate(ds, F.lit(0), lambda a, d: F.greatest(a, d)) + 1).cast(T.IntegerType()),
            )

        return F.struct(
            acc.getField("r").alias("r"), flags.alias("f"), F.transform(acc.getField("r"), one).alias("d")
        )

    rounds = F.sequence(F.lit(1), F.greatest(n_formulas, F.lit(1)))
    init = F.struct(formula_refs.alias("r"), isf.alias("f"), start.alias("d"))
    return F.aggregate(rounds, init, round_, lambda acc: acc.getField("d"))


def has_formula_at(cells: Column, positions: list[int]) -> Column:
    tests = [F.coalesce(is_formula(F.get(cells, p)), F.lit(False)) for p in positions]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
