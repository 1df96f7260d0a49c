"""Turning member labels and display headers into column names."""

from __future__ import annotations

import re

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Runs of characters that are neither letters nor digits (underscore included).
_SEPARATORS = re.compile(r"[\W_]+")
_SEPARATORS_JAVA = r"[^\p{L}\p{N}]+"


def normalize_name(name: str) -> str:
    """``'% Change'`` -> ``'_change'``, ``'25 - 29 years'`` -> ``'25_29_years'``.

    Every run of non-alphanumeric characters becomes one ``_`` and the result
    is lower-cased.  Leading/trailing ``_`` and leading digits are kept, so
    the function is idempotent.
    """
    return _SEPARATORS.sub("_", name).lower()


def normalized_name(label: Column | str) -> Column:
    """The same rule as :func:`normalize_name`, as a Spark expression."""
    col = F.col(label) if isinstance(label, str) else label
    return F.lower(F.regexp_replace(col, _SEPARATORS_JAVA, "_"))


def normalize_names(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename every column by :func:`normalize_name`, then apply ``renames``.

    Raises ``ValueError`` when two columns would end up with the same name,
    instead of silently shadowing one of them.
    """
    names = [normalize_name(c) for c in df.columns]
    if renames:
        names = [renames.get(n, n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def _label_folder():
    # Built in a factory so that Spark ships the function to Python workers by
    # value: executors need not have this package installed.
    import unicodedata

    def fold_label_text(label: str | None) -> str | None:
        """Accent-, case- and spacing-insensitive form of one label.

        Canonical decomposition with combining marks dropped, case-folded,
        trimmed, and inner white-space runs collapsed to one space.
        """
        if label is None:
            return None
        decomposed = unicodedata.normalize("NFD", label)
        no_marks = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return " ".join(no_marks.casefold().split())

    return fold_label_text


fold_label_text = _label_folder()


def fold_label(label: Column | str) -> Column:
    """:func:`fold_label_text` as a vectorised column expression.

    Spark has no function returning Unicode-normalised text, so this runs in
    Python; apply it to distinct labels, not to every row of a cube.
    """
    fold = fold_label_text

    @F.pandas_udf(T.StringType())
    def fold_labels(labels: pd.Series) -> pd.Series:
        return labels.map(fold)

    return fold_labels(F.col(label) if isinstance(label, str) else label)
