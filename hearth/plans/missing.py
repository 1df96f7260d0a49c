"""Recover unpublished cells of the reference-person cube from its subtotals.

In each small area, year and statistic, the cube is a table of age by marital state by
sex, in which the first member of every dimension is the total of the others.  A line of
the table, along one dimension, with a single unknown cell tells its value.  What is found
may complete other lines, so all are gone through until a round finds nothing new.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.cells import latest_values
from hearth.plans import labels as L
from hearth.plans.cohorts import AGE_BANDS
from hearth.plans.households import AGE, MARITAL, SEX

# Executors get these functions with the job and need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYS = ["statistic_label", "census_year", "area_id"]
MEMBERS = {
    AGE: (L.ALL_AGES, *AGE_BANDS),
    MARITAL: (L.ALL_MARITAL_STATES, "Single", "Married (first marriage)", "Re-married", "Separated",
              "Divorced", "Widowed"),
    SEX: (L.ALL_REFERENCE_PERSONS, "Male", "Female"),
}
SHAPE = tuple(map(len, MEMBERS.values()))
#: Tables filled in together; each step needs several arrays of their cells.
TABLES_AT_ONCE = 500


def derive(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fill in tables ``values`` (one per row, NaN where unknown) and say in which round.

    The round is 0 for cells that were known or stay unknown.  Of several values
    proposed for a cell in one round, the smallest that isn't negative counts.
    """
    values, rounds = values.copy(), np.zeros(values.shape, np.int64)
    number, active = 0, np.arange(len(values))
    while len(active):
        number += 1
        tables = values[active]
        unknown = np.isnan(tables)
        known = np.where(unknown, 0.0, tables)
        found = np.full(tables.shape, np.inf)
        for axis in range(1, tables.ndim):
            total = np.take(known, [0], axis)
            parts = known.sum(axis, keepdims=True) - total
            proposed = np.broadcast_to(total - parts, tables.shape).copy()
            first = tuple(slice(0, 1) if x == axis else slice(None) for x in range(tables.ndim))
            proposed[first] = parts
            usable = unknown & (unknown.sum(axis, keepdims=True) == 1) & (proposed >= 0)
            found = np.where(usable, np.minimum(found, proposed), found)
        new = np.isfinite(found)
        values[active] = np.where(new, found, tables)
        rounds[active] = np.where(new, number, rounds[active])
        active = active[new.reshape(len(new), -1).any(axis=1)]
    return values, rounds


def _derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (batch.slice(start, TABLES_AT_ONCE) for batch in batches
             for start in range(0, len(batch), TABLES_AT_ONCE))
    for batch in parts:
        places, known = batch.column("places"), batch.column("known")
        tables = np.full((len(batch), int(np.prod(SHAPE))), np.nan)
        row = np.repeat(np.arange(len(batch)), np.diff(places.offsets.to_numpy()))
        tables[row, places.flatten().to_numpy()] = known.flatten().to_numpy()
        row, place = np.nonzero(np.isnan(tables))
        values, rounds = (x.reshape(tables.shape)[row, place] for x in derive(tables.reshape(-1, *SHAPE)))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(row)) for c in KEYS), pa.array(place),
             pa.array(values, mask=rounds == 0), pa.array(rounds, mask=rounds == 0)],
            names=[*KEYS, "place", "value", "round"])


def derive_missing_cells(cube: DataFrame) -> DataFrame:
    """Every absent or suppressed cell, with its value if the subtotals tell it.

    ``round`` says how many steps it took; it and ``value`` are NULL for cells that stay
    unknown.  Rows with other labels than the published ones aren't cells of the table.
    """
    place = F.lit(0)
    for column, members in MEMBERS.items():
        at = F.array_position(F.array(*map(F.lit, members)), F.col(column))
        place = place * len(members) + F.when(at > 0, at - 1)
    cells = latest_values(cube.withColumn("place", place.cast("bigint")), [*KEYS, "place"])
    cell = F.when(F.col("place").isNotNull() & F.col("value").isNotNull(), F.struct("place", "value"))
    # A table has a few hundred cells, so a group's list is bounded.
    tables = cells.groupBy(*KEYS).agg(F.collect_list(cell).alias("cells")).select(
        *KEYS, F.col("cells.place").alias("places"), F.col("cells.value").alias("known"))
    found = tables.mapInArrow(_derived, "statistic_label string, census_year bigint, area_id bigint, "
                                        "place bigint, value double, round bigint")
    labels, rest = {}, F.col("place")
    for column, members in reversed(MEMBERS.items()):
        labels[column] = F.get(F.array(*map(F.lit, members)), (rest % len(members)).cast("int"))
        rest = F.floor(rest / len(members))
    return found.select(*KEYS, *(labels[c].alias(c) for c in MEMBERS), "value", "round")
