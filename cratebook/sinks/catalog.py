"""External tables over Parquet folders. Dropping or replacing a table never modifies its files."""

import logging
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratebook.files import Files

logger = logging.getLogger(__name__)

MART_SCHEMA = "mart"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class ExternalTable:
    """The external table ``schema.name`` in the session's catalog."""

    def __init__(self, spark: SparkSession, schema: str, name: str):
        self._spark = spark
        self._schema = _quote_identifier(schema)
        self._name = f"{self._schema}.{_quote_identifier(name)}"

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self._name)

    def read(self) -> DataFrame:
        return self._spark.table(self._name)

    def recreate(
        self, folder: str, table_schema: StructType, partition_by: str | None = None
    ) -> None:
        """Recreate the table over ``folder`` and register its partitions in the catalog."""
        self._create(self._spark, folder, table_schema, partition_by)
        if partition_by:
            self._spark.catalog.recoverPartitions(self._name)

    def serve(
        self, folder: str, table_schema: StructType, partition_by: str | None = None
    ) -> None:
        """Point the table at ``folder``. The switch is atomic if the table already has this schema."""
        if self.exists() and self._is_switchable(table_schema, partition_by):
            self._spark.sql(
                f"ALTER TABLE {self._name} SET LOCATION {self._location(folder)}"
            )
            self._spark.catalog.refreshTable(self._name)
        elif partition_by:
            # Use partition discovery, which follows the table location. Catalog partitions would each need relocating.
            session = self._spark.newSession()
            session.conf.set("spark.sql.hive.manageFilesourcePartitions", False)
            self._create(session, folder, table_schema, partition_by)
        else:
            self._create(self._spark, folder, table_schema)

    def _create(
        self,
        session: SparkSession,
        folder: str,
        table_schema: StructType,
        partition_by: str | None = None,
    ) -> None:
        columns_ddl = ", ".join(
            f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
            for field in table_schema
        )
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifier(partition_by)})"
            if partition_by
            else ""
        )
        location = self._location(folder)
        if self.exists():
            self._require_external()
            self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        else:
            self._spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema}")
        session.sql(
            f"CREATE TABLE {self._name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {location}"
        )
        if self._spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            logger.warning(
                "%s is in an in-memory catalog and ends with this process; its files stay",
                self._name,
            )

    def _is_switchable(
        self, table_schema: StructType, partition_by: str | None
    ) -> bool:
        self._require_external()
        metadata = [
            tuple(row[:2])
            for row in self._spark.sql(f"DESCRIBE EXTENDED {self._name}").collect()
        ]
        actual_columns = list(
            takewhile(lambda entry: entry[0] and not entry[0].startswith("#"), metadata)
        )
        ordered_fields = sorted(
            table_schema, key=lambda field: field.name == partition_by
        )
        expected_columns = [
            (field.name, field.dataType.simpleString()) for field in ordered_fields
        ]
        return (
            actual_columns == expected_columns
            and ("Partition Provider", "Catalog") not in metadata
        )

    def _location(self, folder: str) -> str:
        return _quote_literal(Files(self._spark, folder).qualified(folder))

    def _require_external(self) -> None:
        if self._spark.catalog.getTable(self._name).tableType != "EXTERNAL":
            raise ValueError(
                f"{self._name} is not an external table; replacing it could lose its data"
            )
