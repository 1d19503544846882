"""Sew-on formula dialect. The formulas are made up for the tests."""

import random
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from facetflow.functions.arithmetic import column_number, evaluate_row, two_operand_value, with_arithmetic_values


def value(*cells):
    """Value and failure of the first cell; strings that start with '=' are formulas."""
    kinds = ["formula" if isinstance(c, str) and c[:1] == "=" else "text" if isinstance(c, str) else "number" for c in cells]
    values, fails = evaluate_row(kinds, [None if c is None else str(c) for c in cells], [0])
    return (None if values[0] is None else float(values[0])), fails[0]


def test_column_letters():
    assert [column_number(x) for x in ("A", "j", "AB")] == [0, 9, 27]


@pytest.mark.parametrize(
    ("formula", "expected"),
    [
        ("=2+3*4", 14),
        ("=(2+3)*4", 20),
        ("=9-4-3", 2),
        ("=48/4/3", 4),
        ("=-6*-2", 12),
        ("=8---1", 7),
        ("=round( 7/2 )", 4),
        ("=ROUND(-4.5)", -5),
        ("=Round(8765, -3)", 9000),
        ("=ROUND(0.126*2, 1+1.9)", 0.25),
        ("=" + "(" * 5000 + "3" + ")" * 5000, 3),
    ],
)
def test_grammar(formula, expected):
    assert value(formula) == (expected, False)


@pytest.mark.parametrize("formula", ["=", "= 4", "=$B$2", "=SUM(B1:C1)", "=3^2", "=0/0", "=1/0)", "=(1/0", "=4 5", "=ROUND(1,2,3)", "=*3", "=3+", "=()"])
def test_anything_else_is_null_and_never_fails(formula):
    assert value(formula) == (None, False)


def test_references():
    assert value("=B9*c2", 15, " 2.5 ") == (37.5, False)
    assert value("=B1+C1+Z1+3", "n/a", None) == (3, False)
    assert value("=B1+1", "=C1*2", "=D1-1", 6) == (11, False)
    assert value("=B1*3", "=20/3") == (20, False)
    # A is followed once; there its formula meets A again and is NULL, which reads as 0.
    assert value("=A7+4") == (4, False)


def test_division_by_zero_fails_every_formula_that_reaches_it():
    assert value("=5/0") == (None, True)
    assert value("=0/0+5/0") == (None, True)
    assert value("=B1+1", "=2/(3-3)") == (None, True)


def test_cells_without_formula_have_no_result():
    assert value(12) == (None, None)


def test_chained_formulas_are_evaluated_once():
    letters = ["A", "B", "C", "D", "E", "F", "G", "H", "I", "J", "K", "L", "M", "N", "O", "P", "Q", "R", "S", "T", "U", "V", "W", "X", "Y", "Z"]
    names = [a + b for a in ["", *letters] for b in letters][:600]
    twice = [f"={x}1+{x}1" for x in names[1:41]]
    started = time.perf_counter()
    assert value(*twice, 1) == (2**40, False)
    assert value(*twice, "=AO1+1") == (0, False)  # the last one refers to itself, so it counts as 0 for the others
    assert value(*twice, "=1/0") == (None, True)
    assert value(*[f"={x}1+1" for x in names[1:]], 1) == (600, False)
    assert time.perf_counter() - started < 5


def test_results_equal_those_without_memory():
    """Random rows, cycles included, against a plain reading of the rules."""

    def plain(formulas, column, path=()):
        refs = formulas[column]
        if any(r in path for r in refs):
            return None
        return sum((plain(formulas, r, (*path, r)) or 0) if isinstance(formulas[r], list) else formulas[r] for r in refs) + 1

    draw = random.Random(2)
    for _ in range(400):
        row = [[draw.randrange(6) for _ in range(draw.randint(1, 3))] if draw.random() < 0.6 else draw.randint(1, 9) for _ in range(6)]
        texts = ["=" + "+".join(f"{'ABCDEF'[r]}1" for r in x) + "+1" if isinstance(x, list) else x for x in row]
        if isinstance(row[0], list):
            want = plain(row, 0)
            assert value(*texts) == (want, False), texts


def test_short_formulas_agree_with_the_evaluator(spark):
    draw = random.Random(4)
    plain = ["5", "12.5", "0.00001", "999999999.99999", "1e3", "7.123456", "12345678901", " 3 ", "-4", "n/a", "", "=C1*2", "=1/0"]
    rows = []
    for _ in range(3000):
        cells = [None if draw.random() < 0.2 else (draw.choice(["number", "text", "bool", "error"]), draw.choice(plain), None) for _ in range(4)]
        one, two = (draw.choice(["B2", "c7", "D1", "E9", "Z3", "4", "2.5", "123456789.12345", "1234567890", "A1"]) for _ in range(2))
        cells.insert(0, ("formula", f"={one}{draw.choice(['+', '-', ' - ', '*', '/', '--'])}{two}{draw.choice(['', ' '])}", None))
        rows.append((cells,))
    table = spark.createDataFrame(rows, "cells array<struct<kind:string,text:string,cached:string>>")
    got = with_arithmetic_values(table.withColumn("short", two_operand_value(F.col("cells"), 0)), [0]).collect()
    for r in got:
        values, fails = evaluate_row(*([None if c is None else c[k] for c in r["cells"]] for k in (0, 1)), [0])
        want = None if values[0] is None else Decimal(values[0])
        assert (r["formula_values"][0], r["formula_fails"][0]) == (want, fails[0]), r
    assert sum(r["short"] is not None for r in got) > 800
