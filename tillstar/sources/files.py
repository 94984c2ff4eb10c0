"""Readers for the file and database forms of the sources.

* CSV with a header, every column read as text, NA tokens as null.
* JSON tables in either layout: a list of records, or ``{column: {row: value}}``.
* Database tables over JDBC, optionally split into parallel range reads.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from tillstar.functions import rules
from tillstar.functions.text import null_sentinels


def text_schema(columns: Iterable[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def scan_csv(
    spark: SparkSession,
    path: str,
    columns: list[str],
    na_tokens: Iterable[str] = rules.NA_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Reads CSV files with a header line into all-text columns.

    All cells are read as text, so leading zeros and odd text survive. Columns
    are found by their header, wherever the file has them; one without a header
    is taken for the column declared at its place. Quoted fields may hold commas,
    doubled quotes and line breaks. With ``multi_line`` a task reads whole files;
    turn it off for large files without line breaks in fields.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    found = reader.option("inferSchema", False).csv(path).columns
    # Spark names a column without a header _c and its place.
    found = [columns[at] if name == f"_c{at}" and at < len(columns) else name for at, name in enumerate(found)]
    missing = set(columns) - set(found)
    if missing:
        raise ValueError(f"{path} has no columns {sorted(missing)}")
    return null_sentinels(reader.schema(text_schema(found)).csv(path).select(*columns), na_tokens)


def scan_json_records(
    spark: SparkSession, path: str, columns: list[str], orient: str = "records"
) -> DataFrame:
    """Reads JSON tables whose values are read as text.

    ``orient="records"``: each file is a list of objects (or one object per
    line). ``orient="columns"``: each file is one object mapping a column to
    ``{row label: value}``; rows are rebuilt per file and row label, in
    parallel across files.
    """
    if orient == "records":
        return spark.read.schema(text_schema(columns)).option("multiLine", True).json(path)
    if orient != "columns":
        raise ValueError(f"unknown JSON orient: {orient}")
    by_column = StructType([StructField(c, MapType(StringType(), StringType())) for c in columns])
    wide = spark.read.schema(by_column).option("multiLine", True).json(path).withColumn(
        "_file", F.input_file_name()
    )
    cells = wide.select(
        "_file",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("cells")) for c in columns])
        ),
    ).select("_file", "column", F.explode("cells").alias("row", "value"))
    rows = cells.groupBy("_file", "row").pivot("column", columns).agg(F.first("value"))
    return rows.select(*columns)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Reads a whole database table, split into range reads on a numeric column when given."""
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=props,
    )
