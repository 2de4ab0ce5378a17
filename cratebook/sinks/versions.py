"""Versioned tables, replaced by writing a new immutable version and pointing readers at it.

Data files are never copied or moved, which suits object stores. The switch is a single catalog operation, so
even after an interrupted publish readers see all old or all new rows. Concurrent writers are not supported.
"""

import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cratebook import files
from cratebook.files import Files
from cratebook.sinks.catalog import ExternalTable
from cratebook.sinks.folders import write_new
from cratebook.workspace import generate_unique_name

logger = logging.getLogger(__name__)

VERSION_NAME_PATTERN = re.compile(r"v(\d+)-")
# Metadata folders that persist across runs, recording each complete version's schema, each switch and each expiry.
WRITTEN = "_written"
SERVED = "_served"
EXPIRED = "_expired"
KEEP_VERSIONS = 3


class VersionedTable:
    """An external ``table`` backed by one of the numbered versions in ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: ExternalTable,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._table = table
        self._partition_by = partition_by
        self._files = Files(spark, folder)
        self._own_versions: set[int] = set()

    def publish(
        self,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        keep: int | None = None,
        widen: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Write and serve ``df``, expire all but ``keep`` versions if given, and read back the written rows."""
        version = self.stage(df, sort_by, widen)
        self._serve(version)
        if keep:
            self.expire(keep)
        return self.read(version)

    def stage(
        self,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        widen: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Write ``df`` via :func:`write_new` as the next version without serving it, and return its number."""
        version = max(self._written(), default=0) + 1
        name = f"v{version:06d}-{generate_unique_name()}"
        write_new(df, self._path(name), self._partition_by, sort_by, widen)
        self._files.write_text(
            self._path(WRITTEN, name), (widen(df) if widen else df).schema.toDDL()
        )
        self._own_versions.add(version)
        return version

    def finish(self) -> None:
        """Complete an interrupted publish or rollback, and re-register the table if it is missing from the catalog."""
        history = self._history()
        latest_version = max(self._written(), default=None)
        if latest_version in history:
            self._point_at(history[-1])
        elif latest_version:
            self._serve(latest_version)

    def roll_back(self) -> None:
        """Roll back to the latest readable version before the one currently served."""
        current_version = self.served()
        if not (
            earlier_versions := [
                version for version in self.readable() if version < current_version
            ]
        ):
            raise LookupError(f"{self._folder} holds no earlier version")
        self._serve(earlier_versions[-1])

    def expire(self, keep: int = KEEP_VERSIONS) -> None:
        """Expire all versions except the latest ``keep`` and the one currently served.

        Versions written by this instance are deleted. Those from earlier runs are only recorded in ``_expired``
        and left to storage-level cleanup, so that no job deletes another job's output.
        """
        if keep < 1:
            raise ValueError("the newest version must be kept")
        version_names = self._written()
        for version in set(sorted(version_names)[:-keep]) - {
            self.served(),
            *self._noted(EXPIRED),
        }:
            self._files.write_text(self._path(EXPIRED, version_names[version]), "")
            if version in self._own_versions:
                self._files.remove(self._path(version_names[version]))
            else:
                logger.info(
                    "%s has expired and may be deleted",
                    self._path(version_names[version]),
                )

    def served(self) -> int | None:
        return next(reversed(self._history()), None)

    def readable(self) -> list[int]:
        """Return the unexpired versions that have been served at least once, in ascending order."""
        return sorted(set(self._history()) - set(self._noted(EXPIRED)))

    def read(self, version: int) -> DataFrame:
        folder, table_schema = self._stored(version)
        return (
            self._spark.read.schema(table_schema)
            .parquet(folder)
            .select(*table_schema.names)
        )

    def _serve(self, version: int) -> None:
        self._point_at(version)
        self._files.write_text(
            self._path(
                SERVED,
                f"{len(self._history()):010d}-v{version}-{generate_unique_name()}",
            ),
            "",
        )

    def _point_at(self, version: int) -> None:
        self._table.serve(*self._stored(version), self._partition_by)

    def _stored(self, version: int) -> tuple[str, StructType]:
        name = self._written()[version]
        return self._path(name), StructType.fromDDL(
            self._files.read_text(self._path(WRITTEN, name))
        )

    def _written(self) -> dict[int, str]:
        return self._noted(WRITTEN)

    def _noted(self, metadata_dir: str) -> dict[int, str]:
        names = self._files.names(self._path(metadata_dir))
        return {
            int(match[1]): name
            for name in names
            if (match := VERSION_NAME_PATTERN.match(name))
        }

    def _history(self) -> list[int]:
        matches = (
            VERSION_NAME_PATTERN.match(name.partition("-")[2])
            for name in self._files.names(self._path(SERVED))
        )
        return [int(match[1]) for match in matches if match]

    def _path(self, *parts: str) -> str:
        return files.join(self._folder, *parts)


def get_versioned_table(
    spark: SparkSession,
    out_dir: str,
    schema: str,
    name: str,
    partition_by: str | None = None,
) -> VersionedTable:
    """Return the table ``schema.name``, whose versions are stored in ``<out_dir>/<name>``."""
    return VersionedTable(
        spark,
        files.join(out_dir, name),
        ExternalTable(spark, schema, name),
        partition_by,
    )
