"""Create-if-absent catalog tables at explicit locations.

A table is written only when neither the catalog entry nor data at its path
exists, and nothing stored is ever overwritten.  Data already at the path
(for instance left by an earlier session whose catalog was in memory) is
registered, never rewritten -- a plain ``mode('ignore').saveAsTable`` would
replace it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(*parts: str) -> str:
    return ".".join(f"`{p}`" for p in parts)


def default_table_path(spark: SparkSession, namespace: str, name: str) -> str:
    """``<warehouse>/<namespace>.db/<name>``, the catalog's own convention."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/{namespace}.db/{name}"


def path_has_data(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable dataset of format ``fmt``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def is_unfinished(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` was killed or is still going on.

    Spark removes ``_temporary`` only after all of a write's files are in place.
    """
    left = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_temporary")
    return left.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(left)


def settled_folder(spark: SparkSession, path: str, fmt: str = "parquet") -> tuple[str, bool]:
    """The folder that holds the data of ``path``, or is free for it; and whether it has data.

    Folders with an unfinished write are left alone; the data then goes to the
    next one beside them.
    """
    folder, number = path, 1
    while is_unfinished(spark, folder):
        number += 1
        folder = f"{path}_{number}"
    return folder, path_has_data(spark, folder, fmt)


def ensure_namespace(spark: SparkSession, namespace: str, comment: str | None = None,
                     location: str | None = None) -> None:
    """Create the database unless it exists, with a comment and a folder for its tables."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}"
    for clause, text in (("COMMENT", comment), ("LOCATION", location)):
        if text:
            sql += f" {clause} '" + text.replace("'", "\\'") + "'"
    spark.sql(sql)


REPORTS_COMMENT = "This holds all the final dataset for the Reports"
SOURCES_COMMENT = "This holds all the dataset from "


def create_databases(spark: SparkSession, manifest: DataFrame, root: str,
                     reports: str = "report") -> DataFrame:
    """Create the databases of the manifest's sources and of the reports where absent.

    A new database gets a comment and a folder of its own under ``root``; one that
    exists keeps its own.  Returns each database as the catalog shows it, and whether
    this call created it.
    """
    named = manifest.select(F.lower("namespace")).where("namespace IS NOT NULL").distinct().collect()
    rows = []
    for namespace in sorted({reports, *(row[0] for row in named)}):
        absent = not spark.catalog.databaseExists(namespace)
        comment = REPORTS_COMMENT if namespace == reports else SOURCES_COMMENT + namespace
        ensure_namespace(spark, namespace, comment, f"{root.rstrip('/')}/{namespace}")
        found = spark.catalog.getDatabase(namespace)
        rows.append((namespace, found.description, found.locationUri, absent))
    return spark.createDataFrame(
        rows, "namespace string, comment string, location string, created boolean")


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{name}")


def find_table(spark: SparkSession, namespace: str, name: str, path: str | None = None,
               fmt: str = "parquet") -> bool:
    """Whether ``namespace.name`` is stored; finished data at ``path`` is registered first."""
    if table_exists(spark, namespace, name):
        return True
    folder, stored = settled_folder(spark, path or default_table_path(spark, namespace, name), fmt)
    if stored:
        register_table(spark, namespace, name, folder, fmt)
    return stored


def write_table(df: DataFrame, namespace: str, name: str, path: str | None = None,
                fmt: str = "parquet", if_exists: str = "skip") -> str:
    """Store ``df`` as ``namespace.name`` at ``path``; return what happened.

    Stored data is never overwritten or removed.  ``if_exists='skip'`` (default)
    creates the table only when absent and returns ``'created'`` or
    ``'skipped'``; ``'error'`` raises instead of skipping.  ``'replace'`` writes to
    a new folder, points the table at it and returns ``'replaced'``; the old files
    stay, and the columns have to be the same.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    path = path or default_table_path(spark, namespace, name)
    if if_exists not in ("skip", "error", "replace"):
        raise ValueError(f"if_exists must be 'skip', 'error' or 'replace', not {if_exists!r}")
    if find_table(spark, namespace, name, path, fmt):
        if if_exists == "error":
            raise FileExistsError(f"{namespace}.{name} or data at {path} already exists")
        if if_exists == "skip":
            return "skipped"
        table = spark.table(_quote(namespace, name))
        if df.dtypes != table.dtypes:
            raise ValueError(f"{namespace}.{name} has other columns: {table.dtypes}")
        folder = f"{path}_{uuid.uuid4().hex[:12]}"
        df.write.format(fmt).save(folder)
        spark.sql(f"ALTER TABLE {_quote(namespace, name)} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(_quote(namespace, name))
        return "replaced"
    folder, _ = settled_folder(spark, path, fmt)
    try:
        df.write.format(fmt).mode("errorifexists").option("path", folder).saveAsTable(
            _quote(namespace, name))
    except AnalysisException:
        # Another writer got there first; its table stands.
        if find_table(spark, namespace, name, path, fmt):
            return "skipped"
        raise
    return "created"


def register_table(spark: SparkSession, namespace: str, name: str, path: str,
                   fmt: str = "parquet") -> None:
    """Put existing files at ``path`` into the catalog without touching them."""
    ensure_namespace(spark, namespace)
    if not table_exists(spark, namespace, name):
        spark.catalog.createTable(f"{namespace}.{name}", path=path, source=fmt)


def scan_table(spark: SparkSession, name: str, columns=None) -> DataFrame:
    """Chosen columns of a stored source or report table."""
    table = spark.table(name)
    return table.select(*columns) if columns else table
