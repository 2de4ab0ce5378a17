"""Readers for the raw layer of the data lake."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cratebook import files
from cratebook.functions.dates import timestamp_ntz_literal
from cratebook.operators.versions import get_latest_records
from cratebook.parallel import run_parallel
from cratebook.sources.tables import RawTable

TABLE_PLACEHOLDER = "{table}"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet using its stored schema and lowercase the column names."""
    df = spark.read.parquet(path)
    lowercase_names = [name.lower() for name in df.columns]
    return df if lowercase_names == df.columns else df.toDF(*lowercase_names)


@dataclass(frozen=True)
class RawLayer:
    """A reader for the raw tables under ``root``, which may be any URI that Spark can read.

    Table paths default to the form ``<root>/raw_orders.parquet``, unless ``root`` is a template such as
    ``s3a://lake/raw/{table}`` (giving ``.../orders``) or ``locations`` overrides the path.
    """

    spark: SparkSession
    root: str
    locations: Mapping[RawTable, str] = field(default_factory=dict)
    loaded_before: str | None = None

    def as_of(self, cutoff: str) -> "RawLayer":
        """Return a point-in-time view of the layer just before ``cutoff``, an ISO date or timestamp."""
        return replace(self, loaded_before=cutoff)

    def path(self, table: RawTable) -> str:
        if table in self.locations:
            return self.locations[table]
        root = str(self.root)
        if TABLE_PLACEHOLDER in root:
            return root.replace(TABLE_PLACEHOLDER, table.short_name)
        return files.join(root, f"{table.name}.parquet")

    def read(self, table: RawTable) -> DataFrame:
        """Read all rows of ``table``, including duplicates and earlier versions."""
        df = read_parquet(self.spark, self.path(table))
        if self.loaded_before and table.loaded_at:
            return df.filter(
                col(table.loaded_at) < timestamp_ntz_literal(self.loaded_before)
            )
        return df

    def read_all(self, tables: Collection[RawTable]) -> dict[RawTable, DataFrame]:
        """Call :meth:`read` for each table, listing files and inferring schemas in parallel."""
        return dict(
            zip(tables, run_parallel(self.spark, self.read, tables), strict=True)
        )

    def current(self, table: RawTable, *columns: str, **derived: Column) -> DataFrame:
        """Return the key, ``columns`` and ``derived`` values of the most recently loaded record for each key.

        Rows with a null key are dropped. Derived values are computed before the shuffle, so a flag or a
        day count can be shuffled instead of its source strings or dates.
        """
        valid_df = self.read(table).filter(
            " AND ".join(f"{name} IS NOT NULL" for name in table.key)
        )
        return get_latest_records(
            valid_df.withColumns(derived),
            table.key,
            table.loaded_at,
            [*columns, *derived],
        )
