"""Settling every product's color code and allocating codes to new colors.

Precedence per product: (1) the dictionary by simple key, (2) the row's own
code, (3) the dictionary by normalized key, (4) a newly allocated code.

Allocation is defined as a walk over new colors in first-seen order, but it has
a set-based equivalent because an inherited code never raises the highest
number: whether a key is *fresh* depends only on the dictionary and on which
new keys come earlier, so fresh keys are numbered with one distributed row
number, and variants ('X AB') take their base's number plus '+' through a
few rounds of joins, one per level of 'AB' nesting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from facetflow.functions.keys import canonical_display, color_keys, normalized_key, shape_display
from facetflow.functions.text import clean_text, code_display, code_number, has_text, name_style, sku_style, strip_ws
from facetflow.operators.common import global_row_number, written_stage

ROW_KEY = ["file_id", "sheet_index", "source_row"]
# New codes start above this number.
FIRST_FREE_CODE = 202
# Product order in which new colors are first seen.
SOURCE_ORDER = ["source_file", "file_id", "sheet_index", "source_row"]
# Suffix that marks a variant color ('Crystal AB'), compared case-folded.
VARIANT_SUFFIX = " ab"


def with_color_keys(products: DataFrame) -> DataFrame:
    """Adds simple_key and normalized_key of each product's color."""
    return (
        products.withColumn("_keys", color_keys(F.col("color")))
        .withColumn("simple_key", F.col("_keys.simple_key"))
        .withColumn("normalized_key", F.col("_keys.normalized_key"))
        .drop("_keys")
    )


def lookup_codes(keyed: DataFrame, simple_lookup: DataFrame) -> DataFrame:
    """Adds dict_code: the simple-key lookup's code for each product."""
    side = simple_lookup.select(F.col("key").alias("simple_key"), F.col("color_code").alias("dict_code"))
    return keyed.join(side, "simple_key", "left")


def lookup_codes_normalized(keyed: DataFrame, normalized_lookup: DataFrame) -> DataFrame:
    """Adds norm_code: the normalized-key lookup's code for each product."""
    side = normalized_lookup.select(F.col("key").alias("normalized_key"), F.col("color_code").alias("norm_code"))
    return keyed.join(side, "normalized_key", "left")


def with_lookups(products: DataFrame, simple_lookup: DataFrame, normalized_lookup: DataFrame) -> DataFrame:
    """Products with both keys, dict_code and norm_code, and how names and SKUs write the color.

    All of these are found once for each different spelling of a color, then
    joined to the products.
    """
    spellings = with_color_keys(products.select("color").filter("color is not null").distinct())
    known = lookup_codes_normalized(lookup_codes(spellings, simple_lookup), normalized_lookup)
    # Spark knows the size of what is written, and moves no products to join a short list.
    known = written_stage(known.withColumns({"color_in_name": name_style("color"), "color_in_sku": sku_style("color")}))
    return products.join(known, "color", "left").select(*products.columns, *[c for c in known.columns if c != "color"])


def needs_new_code(looked_up: DataFrame) -> Column:
    return (
        F.col("simple_key").isNotNull()
        & F.col("dict_code").isNull()
        & clean_text(F.col("color_code")).isNull()
        & F.col("norm_code").isNull()
        & has_text(F.col("fixation"))
    )


def find_new_keys(looked_up: DataFrame, after: Sequence[str] = ()) -> DataFrame:
    """One row per normalized key that no lookup and no row resolves.

    The first product needing the key (in source order, after the columns of
    ``after``, which are kept) supplies its values; first_rank numbers keys by
    that first product.
    """
    order = [*after, *SOURCE_ORDER]
    pos = F.struct(*order)
    firsts = (
        looked_up.filter(needs_new_code(looked_up))
        .groupBy("normalized_key")
        .agg(
            F.min_by(
                F.struct(
                    *order,
                    "color",
                    F.when(F.col("fixation") == "sew", F.col("shape")).otherwise(F.col("cut")).alias("cut_or_shape"),
                    "size",
                    "fixation",
                ),
                pos,
            ).alias("first")
        )
        .select("normalized_key", "first.*")
    )
    ranked = global_row_number(firsts, [F.col(c) for c in order], "first_rank")
    return ranked.select(
        *after,
        "normalized_key",
        "first_rank",
        "file_id",
        "sheet_index",
        "source_row",
        canonical_display(name_style(F.col("color"))).alias("color"),
        "cut_or_shape",
        "size",
        "fixation",
    )


def _variant_parts(new_keys: DataFrame, suffix: str) -> DataFrame:
    is_variant = F.lower(F.col("color")).endswith(suffix)
    base = F.expr(f"substring(color, 1, char_length(color) - {len(suffix)})")
    return new_keys.select(
        "*",
        is_variant.alias("is_variant"),
        F.when(is_variant, normalized_key(base)).alias("base_key"),
    )


def _high_number(normalized_lookup: DataFrame, above: int) -> int:
    """The greatest of ``above`` and the dictionary's code numbers (one scalar)."""
    top = normalized_lookup.agg(F.max(code_number(F.col("color_code"))).alias("high")).first()["high"]
    return max(above, top or 0)


def _inherited(code: Column) -> Column:
    return F.concat(code_number(code).cast("string"), F.lit("+"))


def allocate_codes(new_keys: DataFrame, normalized_lookup: DataFrame, above: int = FIRST_FREE_CODE, suffix: str = VARIANT_SUFFIX) -> DataFrame:
    """Codes for new keys: fresh numbers above the highest, or a base's number plus '+'.

    Fresh numbers are greater than ``above`` too. Colors that end with ``suffix``
    (lower case) are variants.

    Returns normalized_key, first_rank, color_code, inherited, base_key and
    source ('dictionary', 'earlier' or 'none' for variants; NULL otherwise).
    """
    parts = _variant_parts(new_keys, suffix)
    dict_side = normalized_lookup.select(F.col("key").alias("base_key"), F.col("color_code").alias("base_dict_code"))
    earlier = parts.select(F.col("normalized_key").alias("base_key"), F.col("first_rank").alias("base_rank"))
    classified = (
        parts.join(dict_side, "base_key", "left")
        .join(earlier, "base_key", "left")
        .select(
            "*",
            F.when(~F.col("is_variant"), F.lit(None).cast("string"))
            .when(F.col("base_dict_code").isNotNull(), F.lit("dictionary"))
            .when(F.col("base_rank") < F.col("first_rank"), F.lit("earlier"))
            .otherwise(F.lit("none"))
            .alias("source"),
        )
    )
    classified = written_stage(classified)
    fresh = classified.filter(F.col("source").isNull() | (F.col("source") == "none"))
    high = _high_number(normalized_lookup, above)
    fresh = global_row_number(fresh, [F.col("first_rank")], "_fresh_rank")
    fresh_codes = fresh.select(
        "normalized_key",
        (F.lit(high) + F.col("_fresh_rank")).cast("string").alias("_number"),
        "is_variant",
    ).select(
        "normalized_key",
        F.concat(F.col("_number"), F.when(F.col("is_variant"), F.lit("+")).otherwise(F.lit(""))).alias("color_code"),
    )
    from_dict = classified.filter(F.col("source") == "dictionary").select(
        "normalized_key", _inherited(F.col("base_dict_code")).alias("color_code")
    )
    resolved = fresh_codes.unionByName(from_dict)
    pending = classified.filter(F.col("source") == "earlier").select("normalized_key", "base_key")
    # Chains such as 'X AB AB' resolve one level per round.
    while not pending.isEmpty():
        step = pending.join(
            resolved.select(F.col("normalized_key").alias("base_key"), F.col("color_code").alias("_base_code")),
            "base_key",
        ).select("normalized_key", _inherited(F.col("_base_code")).alias("color_code"))
        step = written_stage(step)
        if step.isEmpty():
            break
        resolved = resolved.unionByName(step)
        pending = pending.join(step.select("normalized_key"), "normalized_key", "left_anti")
    return classified.join(resolved, "normalized_key", "left").select(
        "normalized_key",
        "first_rank",
        "color_code",
        F.coalesce(F.col("source").isin("dictionary", "earlier"), F.lit(False)).alias("inherited"),
        "base_key",
        "source",
    )


def inherit_variant_codes(allocations: DataFrame) -> DataFrame:
    """Variant keys with their base key, where the base's code came from, and the code."""
    return allocations.filter(F.col("source").isNotNull()).select(
        "normalized_key",
        "base_key",
        "source",
        F.when(F.col("source") == "none", F.lit(None).cast("string")).otherwise(F.col("color_code")).alias("code"),
    )


def drafted_codes(looked_up: DataFrame) -> DataFrame:
    """Adds color_code and code_source from the dictionary (simple key) or the row itself; other colors have no code."""
    code = F.when(F.col("simple_key").isNull(), F.col("color_code")).otherwise(F.coalesce("dict_code", clean_text("color_code")))
    own = clean_text(F.col("color_code")).isNotNull()
    source = F.when(F.col("dict_code").isNotNull(), "dictionary").when(F.col("simple_key").isNotNull() & own, "own")
    return looked_up.withColumns({"code_source": source, "color_code": code})


def resolve_codes(looked_up: DataFrame, allocations: DataFrame | None, pad_variants: bool = False) -> DataFrame:
    """Adds resolved color_code (replacing the own code) and code_source.

    Without ``allocations`` no new codes are given. With ``pad_variants`` an
    allocated code has the form under which the dictionary stores it ('008+',
    not '8+'), so a later run gives the same one.
    """
    if allocations is None:
        allocations = looked_up.sparkSession.createDataFrame([], "normalized_key string, color_code string")
    shown = code_display(F.col("color_code")) if pad_variants else F.col("color_code")
    alloc = allocations.select("normalized_key", shown.alias("alloc_code"))
    has_color = F.col("simple_key").isNotNull()
    own = clean_text(F.col("color_code")).isNotNull()
    with_alloc = looked_up.join(alloc, "normalized_key", "left")
    source = (
        F.when(~has_color, F.lit(None).cast("string"))
        .when(F.col("dict_code").isNotNull(), F.lit("dictionary"))
        .when(own, F.lit("own"))
        .when(F.col("norm_code").isNotNull(), F.lit("normalized"))
        .when(has_text(F.col("fixation")) & F.col("alloc_code").isNotNull(), F.lit("allocated"))
    )
    code = (
        F.when(~has_color, F.col("color_code"))
        .when(F.col("dict_code").isNotNull(), F.col("dict_code"))
        .when(own, F.col("color_code"))
        .when(F.col("norm_code").isNotNull(), F.col("norm_code"))
        .when(has_text(F.col("fixation")), F.col("alloc_code"))
    )
    return with_alloc.withColumn("code_source", source).withColumn("color_code", code).drop("alloc_code")


def type_label(fixation: Column) -> Column:
    """Dictionary type label: 'Hot', 'Non', 'K9', else the fixation unchanged."""
    return (
        F.when(fixation == "hot", F.lit("Hot"))
        .when(fixation == "non", F.lit("Non"))
        .when(fixation == "sew", F.lit("K9"))
        .otherwise(fixation)
    )


def build_dictionary_entries(new_keys: DataFrame, allocations: DataFrame) -> DataFrame:
    """Six-column dictionary entries for newly allocated colors."""
    df = new_keys.join(allocations.select("normalized_key", "color_code"), "normalized_key")
    shown_code = code_display(F.col("color_code"))
    sew = F.col("fixation") == "sew"
    cut = F.when(sew, F.lit("K9")).otherwise(strip_ws(F.col("cut_or_shape")))
    size = strip_ws(F.col("size"))
    kind = type_label(F.col("fixation"))
    middle = F.when(sew, shape_display(F.col("cut_or_shape"))).otherwise(size)
    last = F.when(sew, size).otherwise(kind)
    parts = [cut, F.col("color"), middle, last, shown_code]
    article = F.concat_ws("/", *[F.coalesce(p, F.lit("")) for p in parts])
    return df.select(
        "normalized_key",
        "first_rank",
        article.alias("article"),
        cut.alias("cut"),
        "color",
        size.alias("size"),
        kind.alias("type"),
        shown_code.alias("color_code"),
    )
