"""The catalog survives the way through XML unchanged. All values are made up for the test."""

from decimal import Decimal

import pytest

from facetflow.operators import commerceml

COLUMNS = "catalog_row long, " + commerceml.CATALOG
ROWS = [
    (2, "a/1", "first", 1, Decimal(1), "Стразы", None, None, None, None, None),
    (3, " a/1 ", ' <b> & "q"\' \t\r\n x ', -5, Decimal("0.000000000000000001"), "A & B", " ", "8x8", "\n", "Hot", "16cut"),
    (4, "A/1", None, None, None, None, None, None, None, None, None),
    (5, "b\x01", "\x00\x0b", 7, Decimal("12345678901234567890.5"), "Стразы", "]]>", "&amp;", "😀", "￾", "é"),
    (6, " \x02 ", "no sku", 1, None, None, None, None, None, None, None),
    (7, None, "no sku", 1, None, None, None, None, None, None, None),
]


@pytest.mark.parametrize("per_file", [1, 20_000])
def test_values_survive(spark, tmp_path, monkeypatch, per_file):
    monkeypatch.setattr(commerceml, "FILE_PRODUCTS", per_file)
    commerceml.write_commerceml(commerceml.last_per_sku(spark.createDataFrame(ROWS, COLUMNS)), str(tmp_path))
    got = {r["sku"]: tuple(r)[1:] for r in commerceml.read_commerceml(spark, str(tmp_path)).collect()}
    assert got == {
        "a/1": (ROWS[1][2], -5, ROWS[1][4], "A & B", " ", "8x8", "\n", "Hot", "16cut"),
        "A/1": (None,) * 9,
        "b": (None, 7, ROWS[3][4], "Стразы", "]]>", "&amp;", "😀", None, "é"),
    }


def test_an_empty_catalog_is_valid(spark, tmp_path):
    commerceml.write_commerceml(commerceml.last_per_sku(spark.createDataFrame([], COLUMNS)), str(tmp_path))
    assert commerceml.read_commerceml(spark, str(tmp_path)).count() == 0
    assert len(list(tmp_path.glob("version=1/part-*"))) == 1
