"""Writers for warehouse tables, database tables and CSV caches."""

from __future__ import annotations

from pyspark.sql import DataFrame

REPLACE = "overwrite"
FAIL_IF_EXISTS = "errorifexists"


def sink_table(df: DataFrame, path: str, mode: str = REPLACE, fmt: str = "parquet") -> None:
    """Writes a table folder, replacing it (``overwrite``) or failing if it exists.

    Zstandard takes about half off random texts such as uuids, which Parquet's usual codec leaves as long as they are.
    """
    df.write.mode(mode).format(fmt).option("compression", "zstd").save(path)


def sink_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = REPLACE,
    properties: dict[str, str] | None = None,
) -> None:
    """Writes a database table over JDBC, replacing it or failing if it exists."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def sink_csv(df: DataFrame, path: str, mode: str = REPLACE) -> None:
    """Writes a CSV folder with a header line.

    Fields holding commas, quotes or line breaks are quoted; quotes inside
    are doubled.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
