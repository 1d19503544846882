"""Color lookup keys and Unicode-normalized display forms.

Spark has no Unicode case folding and no NFKC normalization, so these few
functions run in Python as Arrow-batched pandas UDFs. Each batch is reduced to
its unique values before any Python string work, so the cost follows the number
of distinct spellings in a batch rather than the number of rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simple_key_of(text: str | None) -> str | None:
    """Strip surrounding whitespace, then full case folding; NULL when empty."""
    if text is None:
        return None
    key = text.strip().casefold()
    return key or None


def canonical_display_of(text: str | None) -> str | None:
    """NFKC form with whitespace runs collapsed to single spaces, ends trimmed."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).split())


def normalized_key_of(text: str | None) -> str | None:
    """NFKC, collapsed whitespace, full case folding; NULL when empty."""
    shown = canonical_display_of(text)
    if shown is None:
        return None
    key = shown.casefold()
    return key or None


def shape_display_of(text: str | None) -> str | None:
    """NFKC, split on whitespace, each word's first letter upper-cased."""
    if text is None:
        return None
    words = unicodedata.normalize("NFKC", text).split()
    return " ".join(w[:1].upper() + w[1:].lower() for w in words)


def _map_unique(s: pd.Series, fn) -> pd.Series:
    values = s.dropna().unique()
    lookup = {v: fn(v) for v in values}
    return s.map(lookup)


@F.pandas_udf(
    T.StructType([T.StructField("simple_key", T.StringType()), T.StructField("normalized_key", T.StringType())])
)
def _color_keys_udf(s: pd.Series) -> pd.DataFrame:
    values = s.dropna().unique()
    simple = {v: simple_key_of(v) for v in values}
    normalized = {v: normalized_key_of(v) for v in values}
    return pd.DataFrame({"simple_key": s.map(simple), "normalized_key": s.map(normalized)})


@F.pandas_udf(T.StringType())
def _normalized_key_udf(s: pd.Series) -> pd.Series:
    return _map_unique(s, normalized_key_of)


@F.pandas_udf(T.StringType())
def _canonical_display_udf(s: pd.Series) -> pd.Series:
    return _map_unique(s, canonical_display_of)


@F.pandas_udf(T.StringType())
def _shape_display_udf(s: pd.Series) -> pd.Series:
    return _map_unique(s, shape_display_of)


def color_keys(c: Column) -> Column:
    """Struct of both lookup keys (simple_key, normalized_key) of a color."""
    return _color_keys_udf(c)


def normalized_key(c: Column) -> Column:
    return _normalized_key_udf(c)


def canonical_display(c: Column) -> Column:
    return _canonical_display_udf(c)


def shape_display(c: Column) -> Column:
    return _shape_display_udf(c)
