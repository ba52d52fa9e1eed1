"""One record for everything that a run has written.

A job that changes several tables writes each as a new version first and then adds
one small record under ``_commits/``. It names the current version of every table,
and the folders of rows that runs have added: edits taken, edits rejected, messages.
A run that touches few rows of a large table writes only these: new ones as a part
``<table>_added``, new values of stored ones as ``<table>_changed``. The next whole
version of the table contains them, so its record leaves them out.
Readers follow the newest finished record, so a run counts as a whole or not at all.
A run that was broken off leaves versions that no record names.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from baaki.sources import sinks, storage

_RECORD = re.compile(r"^(\d+)\.json$")


@dataclass
class Commit:
    """What is current: a version number for each table, and the numbers of all parts of each growing one."""

    number: int = -1
    tables: dict[str, int] = field(default_factory=dict)
    parts: dict[str, list[int]] = field(default_factory=dict)


def _numbers(spark: SparkSession, root: str) -> list[int]:
    names = storage.child_names(spark, os.path.join(root, "_commits"))
    return sorted((int(m.group(1)) for n in names if (m := _RECORD.match(n))), reverse=True)


def _record_path(root: str, number: int) -> str:
    return os.path.join(root, "_commits", f"{number}.json")


def newest(spark: SparkSession, root: str) -> Commit:
    """The newest record that was written to its end; an empty one where there is none."""
    for number in _numbers(spark, root):
        try:
            return Commit(number, **json.loads(storage.read_text(spark, _record_path(root, number))))
        except ValueError:
            continue
    return Commit()


def commit(spark: SparkSession, root: str, tables: dict[str, DataFrame], parts: dict[str, DataFrame]) -> dict[str, str]:
    """Write new versions of ``tables`` and add ``parts`` to growing ones, all or nothing; returns their paths.

    If another run has committed since this one began to write, the record's number is
    taken and this run fails without an effect.
    """
    current = newest(spark, root)
    paths = {name: sinks.write_version(rows, os.path.join(root, "_versions", name)) for name, rows in {**tables, **parts}.items()}
    versions = {name: int(path.rsplit("v=", 1)[1]) for name, path in paths.items()}
    record = {
        "tables": current.tables | {name: versions[name] for name in tables},
        "parts": current.parts | {name: [*current.parts.get(name, []), versions[name]] for name in parts},
    }
    contained = {f"{name}_{kind}" for name in tables for kind in ("added", "changed")} - set(parts)
    record["parts"] = {name: numbers for name, numbers in record["parts"].items() if name not in contained}
    # A record that was broken off keeps its number.
    number = max([current.number, *(n for n in _numbers(spark, root) if not _finished(spark, root, n))]) + 1
    storage.write_new_text(spark, _record_path(root, number), json.dumps(record))
    return paths


def _finished(spark: SparkSession, root: str, number: int) -> bool:
    try:
        return bool(json.loads(storage.read_text(spark, _record_path(root, number))))
    except ValueError:
        return False


def read_parts(spark: SparkSession, root: str, name: str, schema: T.StructType, last_only: bool = False) -> DataFrame:
    """All rows that finished runs have added to a growing table, or those of its last part."""
    numbers = newest(spark, root).parts.get(name, [])
    if not numbers:
        return spark.createDataFrame([], schema)
    wanted = numbers[-1:] if last_only else numbers
    return spark.read.schema(schema).parquet(*(os.path.join(root, "_versions", name, f"v={n}") for n in wanted))
