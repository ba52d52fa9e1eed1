"""Typed scans of the ledger tables.

Each table is read with its declared schema: stored columns are cast to the
declared type, absent columns take their declared default, and an absent table
reads as empty. Filters and projections applied later still reach the Parquet
scan, because the casts are no-ops when the stored types already match.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baaki.functions.dates import utc_date
from baaki.sources import commits, schemas, storage


def conform(df: DataFrame, schema, defaults: dict[str, object] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, fill absent ones."""
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            col = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                col = col.cast(f.dataType)
        else:
            col = F.lit(defaults.get(f.name)).cast(f.dataType)
        cols.append(col.alias(f.name))
    return df.select(*cols)


def table_path(root: str, stored_name: str, fmt: str = "parquet") -> str:
    """Where a stored table lives in a ledger folder."""
    return os.path.join(root, f"{stored_name}.{fmt}")


def current_path(spark: SparkSession, root: str, stored_name: str) -> str:
    """Where the current rows of a Parquet table are: the version that the newest
    commit names, or the table itself."""
    version = commits.newest(spark, root).tables.get(stored_name)
    return table_path(root, stored_name) if version is None else os.path.join(version_dir(root, stored_name), f"v={version}")


def version_dir(root: str, stored_name: str) -> str:
    """The folder of a table's numbered versions."""
    return os.path.join(root, "_versions", stored_name)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", base: str | None = None) -> DataFrame:
    """Read logical table ``name`` from folder ``root`` in format ``fmt``.

    Rows that finished runs have added to it or changed in it are read as these left them. A table that ``root``
    doesn't hold is read from the folder ``base``, if there is one.
    """
    stored, schema, _ = schemas.TABLES[name]
    if fmt == "parquet":
        parts = commits.newest(spark, root).parts
        rows = _read(spark, root, name, fmt, base)
        if parts.get(f"{stored}_added"):
            rows = rows.unionByName(commits.read_parts(spark, root, f"{stored}_added", schema))
        if parts.get(f"{stored}_changed"):
            rows = _with_changes(rows, commits.read_parts(spark, root, f"{stored}_changed", schema))
        return rows
    return _read(spark, root, name, fmt, base)


def _with_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows with their newest values from ``changes``; the first column is the key."""
    key, *values = rows.columns
    run = F.regexp_extract("_metadata.file_path", r"/v=(\d+)/", 1).cast("long")
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*values), run).alias("_new"))
    return rows.join(newest, key, "left").select(
        key, *(F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) for c in values)
    )


def _read(spark: SparkSession, root: str, name: str, fmt: str, base: str | None) -> DataFrame:
    stored, schema, defaults = schemas.TABLES[name]
    path = current_path(spark, root, stored) if fmt == "parquet" else table_path(root, stored, fmt)
    if base is not None and path == table_path(root, stored, fmt) and not storage.exists(spark, path):
        return _read(spark, base, name, fmt, None)
    try:
        if fmt == "parquet":
            raw = spark.read.parquet(path)
        elif fmt == "csv":
            # Columns are matched by header name, read as text and cast below.
            raw = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path)
        elif fmt == "json":
            raw = spark.read.option("primitivesAsString", "true").json(path)
        else:
            raw = spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return conform(raw, schema, defaults)


@dataclass
class Ledger:
    """The ledger tables of one folder, loaded lazily on first use."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    base: str | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt, self.base)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def bills(self) -> DataFrame:
        return self.table("bills")

    @property
    def email_log(self) -> DataFrame:
        return self.table("email_log")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def holidays(self) -> DataFrame:
        return self.table("holidays")

    @property
    def invoice_lines(self) -> DataFrame:
        return self.table("invoice_lines")

    @property
    def txn_feed(self) -> DataFrame:
        return self.table("txn_feed")

    @property
    def signups(self) -> DataFrame:
        return self.table("signups")

    @property
    def ledger_edits(self) -> DataFrame:
        return self.table("ledger_edits")

    @property
    def api_requests(self) -> DataFrame:
        return self.table("api_requests")

    @property
    def model_replies(self) -> DataFrame:
        return self.table("model_replies")

    @cached_property
    def close_date(self):
        """The day after the latest posted transaction: the default as-of
        day. A ledger without transactions falls back to today (UTC)."""
        row = self.transactions.agg(F.date_add(F.max("transaction_date"), 1).alias("d")).first()
        return row["d"] or dt.datetime.now(dt.timezone.utc).date()

    @cached_property
    def intake_date(self):
        """The day of the latest feed submission: the default day of an intake run."""
        row = self.txn_feed.agg(utc_date(F.max("submitted_at")).alias("d")).first()
        return row["d"] or self.close_date


def load_ledger(spark: SparkSession, root: str, fmt: str = "parquet", base: str | None = None) -> Ledger:
    """The ledger tables of ``root``, read lazily with their declared schemas; those it lacks come from ``base``."""
    return Ledger(spark, root, fmt, base)
