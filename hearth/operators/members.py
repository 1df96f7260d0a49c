"""Numbers in place of the labels that a cube repeats in every row.

A cube has hundreds of distinct combinations of labels but millions of rows.  A step that
shuffles or sorts whole rows handles a fraction of the bytes if each row carries the number
of its combination; the labels are put back afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.session import new_work_dir

#: Texts that each small area has for itself: there are too many for a table of labels.
AREA_TEXTS = ("area_code", "area_name", "electoral_divisions")


def label_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """The text columns but those of single areas and those in ``exclude``."""
    skip = {*AREA_TEXTS, *exclude}
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def number_members(df: DataFrame, **groups: Sequence[str]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Replace each group of columns by one number column of the group's name.

    Also returns the stored tables that say what the numbers stand for.  NULL is a
    member like any other; groups without columns are left out.
    """
    members = {}
    for name, columns in groups.items():
        if not columns:
            continue
        path = new_work_dir(df.sparkSession, "members")
        # Stored, because numbers given anew could differ.
        (df.select(*columns).distinct().withColumn(name, F.monotonically_increasing_id())
         .write.parquet(path))
        members[name] = df.sparkSession.read.parquet(path)
    for name, table in members.items():
        columns = groups[name]
        table = table.withColumnsRenamed({c: f"_{c}" for c in columns})
        same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns))
        df = df.join(table, same).drop(*columns, *(f"_{c}" for c in columns))
    return df, members


def restore_members(df: DataFrame, members: dict[str, DataFrame]) -> DataFrame:
    """Put the columns back that :func:`number_members` replaced."""
    for name, table in members.items():
        df = df.join(table, name).drop(name)
    return df
