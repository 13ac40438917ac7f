"""A versioned catalog table that a job can rebuild from its previous version.

Writes alternate between two backing tables, and a view with the unsuffixed name points to the newer
one. A version is committed only once its marker exists, so an interrupted write leaves the previous
version intact.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from screentally.sources.catalog import create_table, read_table, replace_table
from screentally.sources.files import list_child_names, make_folder
from screentally.workspace import Workspace

logger = logging.getLogger(__name__)


class Version(NamedTuple):
    """A committed version's number and a label describing the update."""

    number: int
    label: str


class VersionedTable:
    """A table whose versions are full snapshots; only the latest two are retained."""

    def __init__(self, workspace: Workspace, name: str, schema: str) -> None:
        self.spark = workspace.spark
        self.name = workspace.table(name)
        self.schema = StructType.fromDDL(schema)
        self._finished = workspace.path("versions", name)
        create_table(self.spark, self._copy(0), schema)

    def versions(self) -> list[Version]:
        """List the committed versions, oldest first."""
        markers = (
            name.partition("-") for name in list_child_names(self.spark, self._finished)
        )
        return sorted(Version(int(version), label) for version, _, label in markers)

    def latest(self) -> DataFrame:
        """Return the latest committed version, or an empty DataFrame if there is none."""
        return read_table(self.spark, self._copy(len(self.versions())))

    def write_next(self, df: DataFrame, label: str = "full") -> None:
        """Write ``df`` as the next version."""
        self.write(
            df, max((version + 1 for version, _ in self.versions()), default=0), label
        )

    def write(self, df: DataFrame, version: int, label: str = "full") -> None:
        """Write ``df`` as ``version``, which must be greater than all existing versions."""
        target = self._copy(len(self.versions()) + 1)
        replace_table(df.select(*self.schema.names).to(self.schema), target)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS SELECT * FROM {target}")
        make_folder(self.spark, f"{self._finished}/{version}-{label}")
        logger.info("stored version %d (%s) of %s", version, label, self.name)

    def _copy(self, version_count: int) -> str:
        return f"{self.name}_copy_{version_count % 2}"
