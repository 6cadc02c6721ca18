"""Table and view management within one namespace of the session's catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pitchledger.functions.parsing import sql_literal, quoted
from pitchledger.runtime import new_scratch_path, limit_task_size
from pitchledger.sources.folders import rebalance_for_write

# Plain file formats with no transaction log.
FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


class Namespace:
    """A `schema` or `catalog.schema`, created on demand at `location` or in the default warehouse."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = ".".join(map(quoted, name.split(".")))
        location_clause = (
            "" if location is None else f" LOCATION {sql_literal(location)}"
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name}{location_clause}")
        database = spark.catalog.getDatabase(self.name)
        self.location = database.locationUri
        self._format = spark.conf.get("spark.sql.sources.default")
        self._plain_files = (
            database.catalog == "spark_catalog" and self._format in FILE_FORMATS
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Namespace:
        """Create an empty scratch namespace in the shared directory."""
        return cls(
            spark,
            f"pitchledger_{uuid.uuid4().hex}",
            new_scratch_path(spark, "warehouse"),
        )

    def qualified(self, name: str) -> str:
        """Return the fully qualified name of a table or view."""
        return f"{self.name}.{quoted(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table or view exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read a table or view as a DataFrame."""
        return self.spark.table(self.qualified(name))

    def replace_table(self, name: str, df: DataFrame, *, grouped: bool = False) -> None:
        """Create the table or replace its data and schema. The old table stays readable while writing and on failure.

        Uses the session's default format. Tables with a `snapshot_date` column are partitioned by it. Set `grouped`
        to skip the shuffle when `df` is already clustered by date.
        """
        is_partitioned = "snapshot_date" in df.columns
        df = (
            rebalance_for_write(df, "snapshot_date")
            if is_partitioned and not grouped
            else df
        )
        writer = df.write.format(self._format).mode("overwrite")
        writer = writer.partitionBy("snapshot_date") if is_partitioned else writer
        if not self._plain_files:
            self._save(writer, self.qualified(name))
            return
        # Plain files cannot be overwritten atomically, so write a staging table elsewhere and swap it in by renaming.
        staging_table = self.qualified(f"{name}_staged")
        self._save(
            writer.options(
                path=self._idle_folder(name), partitionOverwriteMode="static"
            ),
            staging_table,
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.qualified(name)}")

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a view, which is evaluated whenever it is read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _save(self, writer: DataFrameWriter, table: str) -> None:
        with limit_task_size(self.spark):
            writer.saveAsTable(table)

    def _idle_folder(self, name: str) -> str:
        """Return the table's inactive directory: whichever of `a` and `b` the catalog does not point to."""
        metadata = (
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()
            if self.has(name)
            else []
        )
        dir_a_is_active = any(
            row[0] == "Location" and row[1].endswith("/a") for row in metadata
        )
        return f"{self.location}/{name}/{'b' if dir_a_is_active else 'a'}"
