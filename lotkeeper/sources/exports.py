"""Read tables and feeds exported as ``<export_dir>/<name>.parquet``, a file or a directory."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotkeeper.tables import STORED, Table


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table's files or has a different type."""


@dataclass(frozen=True)
class LiveTables:
    """A substitute for the export directory that lets any query read the tables written by jobs.

    Attributes:
        stored: A function that reads a stored table, such as a warehouse snapshot's ``read``.
        feeds: The directory of exported feeds, if the query reads any.
    """

    stored: Callable[[Table], DataFrame]
    feeds: str | None = None


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def get_export_path(source: str | LiveTables, table: Table) -> str:
    """Return the path of a table's exported Parquet data."""
    if isinstance(source, LiveTables):
        if source.feeds is None or table in STORED:
            raise ValueError(f"This needs {table.name} as exported files")
        source = source.feeds
    return f"{source.rstrip('/')}/{table.name}.parquet"


def read_table(
    spark: SparkSession, source: str | LiveTables, table: Table
) -> DataFrame:
    """Read a table with its declared schema."""
    if isinstance(source, LiveTables) and table in STORED:
        return source.stored(table).select(*table.columns)
    return spark.read.schema(to_ddl(table.columns)).parquet(
        get_export_path(source, table)
    )


def read_tables(
    spark: SparkSession, export_dir: str, *tables: Table
) -> list[DataFrame]:
    """Read several tables with their declared schemas, in the order given."""
    return [read_table(spark, export_dir, table) for table in tables]


def verify_schema(spark: SparkSession, export_dir: str, table: Table) -> None:
    """Validate the schema in the Parquet footers, since a missing column would be read as nulls."""
    df = spark.read.option("mergeSchema", True).parquet(
        get_export_path(export_dir, table)
    )
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in table.columns.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the given columns, filling missing ones with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {dtype}) AS {name}"
            for name, dtype in columns.items()
        )
    )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so joins and unions with it are pruned."""
    return conform_to_schema(spark.range(0).limit(0), columns)
