"""Saved tables: parquet in the shared folder, published through the catalog.

Every write goes to a new folder ``<root>/<table>/<run id>-<n>``; only after the
write has committed is the catalog table pointed at it. A job stopped
part-way therefore never leaves a half-written table behind: readers keep
seeing the previous complete version, and a rerun writes a fresh folder.
Older versions are left in place for the operator's retention policy; the
store never deletes anything.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cropscope.session import shared_dir


class TableStore:
    """Named tables of one database, written under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "cropscope"):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/tables").rstrip("/")
        self.database = database
        self.run_id = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]
        self._writes = 0
        # Where this store wrote the newest files of each table.
        self.locations: dict[str, str] = {}
        # Fingerprint of the raw inputs the written tables derive from (see ``is_current``).
        self.inputs_tag: str | None = None
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_{database}'")

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        """A new folder for the next version of ``name``."""
        self._writes += 1
        return f"{self.root}/{name}/{self.run_id}-{self._writes:04d}"

    def write(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as a new version of table ``name``, publish it, return its row count, taken while writing."""
        location = self.path(name)
        written = Observation()
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(location)
        self.publish(name, location)
        self.locations[name] = location
        return written.get["rows"]

    def publish(self, name: str, location: str) -> None:
        """Point table ``name`` at the files in ``location``.

        A table that keeps its columns is switched in one step, so readers always
        find a complete version. Only a change of columns replaces the table itself.
        """
        columns = self.spark.read.parquet(location).schema
        if self.exists(name) and self.read(name).schema == columns:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(self.qualified(name))
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self.spark.catalog.createTable(self.qualified(name), path=location, source="parquet")
        self._tag(name)

    def rename(self, written: str, name: str) -> None:
        """Publish the current files of table ``written`` as table ``name``."""
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(written)}")
        self.publish(name, details.where("col_name = 'Location'").first()["data_type"])

    def _tag(self, name: str) -> None:
        if self.inputs_tag is not None:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES "
                           f"('cropscope.inputs' = '{self.inputs_tag}')")

    def is_current(self, names: tuple[str, ...]) -> bool:
        """Whether every named table exists and was written from inputs with this store's fingerprint."""
        if self.inputs_tag is None:
            return False
        for name in names:
            if not self.exists(name):
                return False
            props = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}
            if props.get("cropscope.inputs") != self.inputs_tag:
                return False
        return True

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))
