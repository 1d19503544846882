"""Code allocation against a sequential model, and code resolution precedence."""

import random

from pyspark.sql import functions as F

from facetflow.functions.keys import canonical_display_of, normalized_key_of
from facetflow.operators import codes


def sequential_model(new_colors, dictionary):
    """Walk new colors in order, as a single-threaded allocator would."""
    known = {normalized_key_of(c): code for c, code in dictionary}

    def number(code):
        body = code[:-1] if code.endswith("+") else code
        return int(body) if body.isdigit() else 0

    out = {}
    for color in new_colors:
        key = normalized_key_of(color)
        shown = canonical_display_of(color)
        base = shown[:-3] if shown.casefold().endswith(" ab") else None
        code = None
        if base is not None:
            base_key = normalized_key_of(base)
            base_code = known.get(base_key, out.get(base_key))
            if base_code is not None:
                code = f"{number(base_code)}+"
        if code is None:
            high = max([202, *[number(c) for c in known.values()], *[number(c) for c in out.values()]])
            code = str(high + 1) + ("+" if base is not None else "")
        out[key] = code
    return out


def run_allocation(spark, new_colors, dictionary):
    rows = [(normalized_key_of(c), i + 1, c) for i, c in enumerate(new_colors)]
    new_keys = spark.createDataFrame(rows, "normalized_key string, first_rank long, color string")
    lookup = spark.createDataFrame(
        [(normalized_key_of(c), code) for c, code in dictionary], "key string, color_code string"
    )
    got = codes.allocate_codes(new_keys, lookup).collect()
    return {r.normalized_key: r.color_code for r in got}


def test_variants_follow_bases(spark):
    dictionary = [("Crystal", "001"), ("Jet", "008"), ("Siam", "210")]
    new = ["Rose", "Rose AB", "Jet AB", "Amber AB", "Amber", "Rose AB AB", "Mix AB"]
    assert run_allocation(spark, new, dictionary) == sequential_model(new, dictionary)
    got = run_allocation(spark, new, dictionary)
    assert got["rose"] == "211" and got["rose ab"] == "211+" and got["jet ab"] == "8+"
    assert got["amber ab"] == "212+" and got["amber"] == "213"


def test_random_allocations_match_the_model(spark):
    rng = random.Random(7)
    words = ["Rose", "Jet", "Topaz", "Opal", "Lime"]
    dictionary = [("Jet", "005"), ("Opal AB", "207+"), ("Weird", "MIX003")]
    for _ in range(3):
        pool = []
        for w in words:
            for depth in range(3):
                pool.append(w + " AB" * depth)
        rng.shuffle(pool)
        new = [c for c in pool if normalized_key_of(c) not in {normalized_key_of(d) for d, _ in dictionary}]
        assert run_allocation(spark, new, dictionary) == sequential_model(new, dictionary)


def test_resolution_precedence(spark):
    products = spark.createDataFrame(
        [
            (1, "Crystal", "999", "hot", "dict wins over own"),
            (2, "Nova", "042", "hot", "own code kept"),
            (3, "ＣＲＹＳＴＡＬ  AB", None, "hot", "normalized match"),
            (4, "Nova Blue", None, "non", "allocated"),
            (5, "Nova Blue", None, None, "no fixation, unresolved"),
            (6, "  ", "777", "hot", "blank color keeps own"),
        ],
        "source_row int, color string, color_code string, fixation string, note string",
    ).withColumns({"file_id": F.lit(1).cast("long"), "sheet_index": F.lit(0), "source_file": F.lit("f")})
    simple = spark.createDataFrame([("crystal", "001"), ("crystal ab", "001+")], "key string, color_code string")
    normalized = spark.createDataFrame([("crystal", "001"), ("crystal ab", "001+")], "key string, color_code string")
    looked = codes.with_lookups(products, simple, normalized)
    alloc = spark.createDataFrame([("nova blue", 1, "203", False)], "normalized_key string, first_rank long, color_code string, inherited boolean")
    out = {r.source_row: (r.color_code, r.code_source) for r in codes.resolve_codes(looked, alloc).collect()}
    assert out == {
        1: ("001", "dictionary"),
        2: ("042", "own"),
        3: ("001+", "normalized"),
        4: ("203", "allocated"),
        5: (None, None),
        6: ("777", None),
    }
