"""Slicing, pairing, pivoting and stacking long statistical cubes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.names import normalize_name


def slice_cube(df: DataFrame, members: Mapping[str, object] | None = None,
               where: Column | None = None) -> DataFrame:
    """Keep rows whose columns equal the given members (a list means IN).

    Labels match exactly, case and white space included.  The predicate is
    a plain conjunction, so Spark pushes it into the Parquet scan.
    """
    cond = F.lit(True)
    for column, member in (members or {}).items():
        if isinstance(member, (list, tuple, set, frozenset)):
            cond = cond & F.col(column).isin(list(member))
        else:
            cond = cond & (F.col(column) == F.lit(member))
    if where is not None:
        cond = cond & where
    return df.where(cond)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; renaming a column that is absent does nothing."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def sort_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total ascending order on ``keys`` (a range-partitioned global sort)."""
    return df.orderBy(*keys)


def scale_measures(df: DataFrame, factor: float, columns: Iterable[str] | None = None,
                   exclude: Iterable[str] = ()) -> DataFrame:
    """Multiply measure columns by ``factor`` (thousands -> persons).

    These are ``columns``, or all columns of floating-point numbers when it is None, in
    either case without those in ``exclude``.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    skip = set(exclude)
    return df.withColumns({c: F.col(c) * F.lit(float(factor)) for c in columns if c not in skip})


def pair_measures(df: DataFrame, keys: Sequence[str], label: str,
                  measures: Mapping[str, str], value: str = "value") -> DataFrame:
    """Put several statistics of one cube side by side, one column each.

    ``measures`` maps output column -> statistic label.  Values of a
    statistic are summed per key (NULLs skipped; NULL when no value is
    present).  Keys lacking a row of any of the statistics are dropped.
    This is one aggregation instead of a self-join per statistic.
    """
    aggs = []
    for out, member in measures.items():
        hit = F.col(label) == F.lit(member)
        aggs.append(F.sum(F.when(hit, F.col(value))).alias(out))
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"_{out}_rows"))
    paired = df.where(F.col(label).isin(list(measures.values()))).groupBy(*keys).agg(*aggs)
    present = F.lit(True)
    for out in measures:
        present = present & (F.col(f"_{out}_rows") > 0)
    return paired.where(present).drop(*[f"_{out}_rows" for out in measures])


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attach a lookup (a rate per age band, a population per year) by equal keys.

    Unmatched rows on either side are dropped.  A small lookup is sent to all
    tasks by its measured size; otherwise both sides are shuffled on ``keys``.
    """
    return facts.join(lookup, list(keys), "inner")


def proportions(df: DataFrame, denominator: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Add ``<column>_proportion = column / denominator`` for every other measure.

    The denominator itself and ``exclude`` columns get no proportion; a zero
    or NULL denominator gives NULL.
    """
    from hearth.functions.arithmetic import ratio

    skip = set(exclude) | {denominator}
    return df.withColumns({f"{c}_proportion": ratio(F.col(c), F.col(denominator))
                           for c in df.columns if c not in skip})


def single_value(value: str = "value", what: str = "cell") -> Column:
    """Aggregate giving a cell's one value; raises if it holds two different ones.

    Exact repeats count once; a NULL and a non-NULL value also conflict.
    """
    v = F.col(value)
    conflict = ((F.max(v) != F.min(v))
                | ((F.count(F.lit(1)) > F.count(v)) & (F.count(v) > 0)))
    return F.when(conflict, F.raise_error(F.lit(f"two different values for one {what}"))
                  ).otherwise(F.max(v).cast("double"))


def pivot_wide(df: DataFrame, keys: Sequence[str], on: str, value: str = "value",
               members: Sequence | None = None, names: Mapping | None = None,
               what: str | None = None, order_by: str | None = None) -> DataFrame:
    """Long to wide: one row per key, one column per member of ``on``.

    Exact repeated rows count once; a key and member with two different
    values raises an error instead of picking one arbitrarily -- unless
    ``order_by`` names a column, in which case the value of the row with the
    smallest ``order_by`` is taken.  A member without a row gives NULL.
    ``members`` fixes the columns and their order (otherwise the sorted
    distinct members); ``names`` maps a member to its column name (default:
    the normalised label).
    """
    pick = (F.min_by(F.col(value), F.col(order_by)).cast("double") if order_by
            else single_value(value, what or f"{', '.join(keys)}, {on}"))
    cells = df.groupBy(*keys, on).agg(pick.alias(value))
    if members is None:
        members = [r[0] for r in cells.select(on).distinct().where(F.col(on).isNotNull())
                   .orderBy(on).collect()]
    members = list(members)
    wide = cells.groupBy(*keys).pivot(on, members).agg(F.max(value))
    rename = {}
    for m in members:
        target = (names or {}).get(m) if names else None
        rename[str(m)] = target if target is not None else normalize_name(str(m))
    out = [F.col(k) for k in keys]
    seen = set(keys)
    for m in members:
        name = rename[str(m)]
        if name in seen:
            raise ValueError(f"pivot members collide on column name {name!r}")
        seen.add(name)
        out.append(F.col(f"`{m}`").cast("double").alias(name))
    return wide.select(*out)


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct combinations of ``columns``."""
    return df.select(*columns).distinct()


def future_grid(df: DataFrame, entity: str, period: str, periods: Sequence[int],
                distinct: bool = True) -> DataFrame:
    """Every distinct ``entity`` of ``df`` paired with each of ``periods``.

    ``periods`` is a short list given by the caller, so the broadcast side
    of the cross join is bounded by that parameter.  With
    ``distinct=False`` the rows of ``df`` (already one per entity) are
    paired as they are, keeping their other columns.
    """
    grid = df.sparkSession.createDataFrame([(int(p),) for p in periods], f"{period} bigint")
    members = distinct_members(df, [entity]) if distinct else df
    return members.crossJoin(F.broadcast(grid))


def attach_scalars(df: DataFrame, lookup: DataFrame, what: str = "lookup",
                   by: Sequence[str] = (), missing: str = "error") -> DataFrame:
    """Attach the columns of a one-row ``lookup`` to every row of ``df``.

    With ``by``, the lookup holds one row per group of these keys, and every row gets
    its own group's.  Several rows for one group are an error.  So is none, unless
    ``missing='null'``, which attaches NULLs.

    The lookup is reduced to one row (per group) by an aggregation before the join.
    Without ``by``, the broadcast side is therefore provably a single row.
    """
    if missing not in ("error", "null"):
        raise ValueError(f"missing must be 'error' or 'null', not {missing!r}")
    cols = [c for c in lookup.columns if c not in by]
    one = lookup.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in cols])
    if by:
        joined = df.join(one, list(by), "left")
    elif missing == "error":
        joined = one
    else:
        joined = df.crossJoin(F.broadcast(one))
    rows = F.coalesce("_rows", F.lit(0))
    wrong = rows != 1 if missing == "error" else rows > 1
    guard = F.when(wrong, F.raise_error(F.concat(
        F.lit(f"expected exactly one {what} row, found "), rows.cast("string")))).otherwise(F.lit(True))
    # A filter, unlike an unused column, cannot be pruned away by the optimizer.
    checked = joined.where(guard.cast("boolean")).drop("_rows")
    return checked if by or missing == "null" else df.crossJoin(F.broadcast(checked))


def union_releases(frames: Sequence[DataFrame], column_maps: Sequence[Mapping[str, str]] = (),
                   label_maps: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Stack releases whose column names and labels differ; duplicates are kept.

    ``column_maps[i]`` renames columns of ``frames[i]``; ``label_maps`` maps
    column -> {old label: new label} and is applied after stacking.
    """
    aligned = []
    for i, frame in enumerate(frames):
        mapping = column_maps[i] if i < len(column_maps) else {}
        aligned.append(frame.withColumnsRenamed(dict(mapping)) if mapping else frame)
    out = aligned[0]
    for frame in aligned[1:]:
        out = out.unionByName(frame)
    for column, mapping in (label_maps or {}).items():
        out = out.replace(dict(mapping), subset=[column])
    return out


def append_rows(history: DataFrame, new_rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Append newly computed rows to a history under a declared schema, by name."""
    def conform(frame: DataFrame) -> DataFrame:
        return frame.select(*[
            (F.col(f.name).try_cast(f.dataType) if f.name in frame.columns
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])
    return conform(history).unionByName(conform(new_rows))


def clean_labels(df: DataFrame, column: str, pattern: str, replacement: str = "") -> DataFrame:
    """Regular-expression replacement in member labels."""
    return df.withColumn(column, F.regexp_replace(F.col(column), pattern, replacement))
