"""Tables that are replaced all at once, by publishing one small file.

Table data is written under new names only, never over existing files. What
belongs to each table is said in a catalogue, ``_published/<number>.json``, and
the one with the highest number holds. It appears complete or not at all, so
readers see either all tables as they were or all as they are now, wherever a
writer stops. Renames concern only this small file, which also suits object
stores.

One writer may work on a target at a time. Earlier versions stay readable;
``unused_paths`` names what may be deleted once nobody reads them any more.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "_published"


@dataclass(frozen=True)
class TableVersion:
    """One state of a table: the Parquet folders and files that make it up, and how it was loaded."""

    paths: list[str]
    rows_in: int
    rows_out: int
    # Folder that lists the source files loaded so far; None for other sources.
    sources: str | None = None


@dataclass(frozen=True)
class Catalogue:
    """The published tables of a target, and the last complete refresh among what they come from."""

    tables: dict[str, TableVersion] = field(default_factory=dict)
    refresh: str | None = None
    number: int = 0


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and a function that turns texts into its paths."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), to_path


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names in a folder, hidden ones left out; empty where there is no folder."""
    fs, to_path = file_system(spark, folder)
    if not fs.exists(to_path(folder)):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(to_path(folder))]
    return sorted(n for n in names if not n.startswith("."))


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    """Writes a small JSON file that appears complete or not at all."""
    fs, to_path = file_system(spark, path)
    folder, name = path.rsplit("/", 1)
    unfinished = to_path(f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = fs.create(unfinished)
    stream.write(bytearray(json.dumps(record).encode()))
    stream.close()
    if fs.exists(to_path(path)) or not fs.rename(unfinished, to_path(path)):
        raise OSError(f"{path} exists already: another writer is at work")


def read_record(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path, wholetext=True).first().value)


def published(spark: SparkSession, target: str) -> Catalogue:
    """What holds for ``target`` now; an empty catalogue before anything is published."""
    names = file_names(spark, f"{target}/{PUBLISHED}")
    if not names:
        return Catalogue()
    record = read_record(spark, f"{target}/{PUBLISHED}/{names[-1]}")
    tables = {name: TableVersion(**version) for name, version in record["tables"].items()}
    return Catalogue(tables, record["refresh"], int(names[-1].split(".")[0]))


def publish(spark: SparkSession, target: str, tables: dict[str, TableVersion], refresh: str | None = None) -> None:
    """Puts new versions of some tables in place, all at the same moment; the others stay."""
    now = published(spark, target)
    record = {
        "tables": {name: asdict(version) for name, version in (now.tables | tables).items()},
        "refresh": refresh or now.refresh,
    }
    write_record(spark, f"{target}/{PUBLISHED}/{now.number + 1:012d}.json", record)


def new_path(target: str, table: str) -> str:
    """A folder name that no version of the table has used."""
    return f"{target}/{table}/{uuid.uuid4().hex}"


def read_version(spark: SparkSession, version: TableVersion) -> DataFrame:
    return spark.read.parquet(*version.paths)


def unused_paths(spark: SparkSession, target: str, keep: int = 2) -> list[str]:
    """Table folders that none of the last ``keep`` catalogues uses, for deletion between two runs."""
    names = file_names(spark, f"{target}/{PUBLISHED}")[-keep:]
    records = [read_record(spark, f"{target}/{PUBLISHED}/{name}") for name in names]
    # Version names are unique, so a folder is in use where its name occurs.
    used = json.dumps(records)
    tables = [name for name in file_names(spark, target) if not name.startswith("_")]
    folders = [f"{table}/{name}" for table in tables for name in file_names(spark, f"{target}/{table}")]
    return [f"{target}/{folder}" for folder in folders if folder not in used]
