"""Color keys and display forms, without Spark."""

from facetflow.functions.keys import canonical_display_of, normalized_key_of, shape_display_of, simple_key_of


def test_simple_key_strips_and_folds():
    assert simple_key_of("  Crystal AB ") == "crystal ab"
    assert simple_key_of("STRASSE ß") == "strasse ss"
    assert simple_key_of(" \t ") is None


def test_normalized_key_matches_full_width_and_nbsp():
    # Made-up spellings: full-width letters and a no-break space inside.
    assert normalized_key_of("ＣＲＹＳＴＡＬ  ab") == "crystal ab"
    assert normalized_key_of("Crystal АВ") != normalized_key_of("Crystal AB")


def test_display_forms():
    assert canonical_display_of("  Light   ROSE ") == "Light ROSE"
    assert shape_display_of("ＲＩＶＯＬＩ  4041") == "Rivoli 4041"
