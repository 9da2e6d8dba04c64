"""Text keys for matching names that differ only in case or accents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _make_fold_udf():
    # Built inside a function so the UDF ships by value to the Python
    # workers and does not need this package installed on them.
    def fold_batch(names: pd.Series) -> pd.Series:
        import unicodedata

        def fold(text):
            if text is None:
                return None
            decomposed = unicodedata.normalize("NFD", text.lower())
            return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))

        return names.map(fold)

    return F.pandas_udf(fold_batch, StringType())


_fold_udf = None


def folded_name(name: Column) -> Column:
    """A key equal for names that differ only in letter case or accents.

    Lower-cases, decomposes (NFD) and drops combining marks; spaces and all
    other characters still count.  Spark has no Unicode-normalisation
    function, so this small per-value helper runs as an Arrow-batched pandas
    UDF; the grouping around it stays in Spark.
    """
    global _fold_udf
    if _fold_udf is None:
        _fold_udf = _make_fold_udf()
    return _fold_udf(name)


def _make_key_udf():
    # Built inside a function for the same reason as above.
    def key_batch(names: pd.Series) -> pd.Series:
        import unicodedata

        def plain(text):
            return "".join(ch for ch in unicodedata.normalize("NFD", text) if not unicodedata.combining(ch))

        def key(text):
            # Through upper case, as some letters have several lower-case forms.
            return " ".join(plain(plain(text).upper().casefold()).split())

        return names.map(key, na_action="ignore")

    return F.pandas_udf(key_batch, StringType())


_key_udf = None


def business_key(name: Column) -> Column:
    """A key equal for texts that differ only in letter case, accents or the amount of white space.

    Blank texts give an empty key.
    """
    global _key_udf
    if _key_udf is None:
        _key_udf = _make_key_udf()
    return _key_udf(name)
