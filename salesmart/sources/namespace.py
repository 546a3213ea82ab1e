"""Register published tables in the Spark SQL catalog.

Each version of a table becomes an external catalog table whose partitions are exactly its published
folders, so queries prune partitions and never list superseded files. Users query a view over one
of these tables, because only a view can be swapped atomically.
"""

import zlib

from pyspark.sql import SparkSession

from salesmart.sources.tables import Table, Version

# Keep the previous version registered alongside the current one for in-flight queries.
_RETAINED_VERSIONS = 2


class Namespace:
    """A database of views (`name`) and a database of their backing tables (`<name>_versions`)."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a valid namespace")
        self.name = name
        self._spark = spark
        self._root = root
        self._versions = f"{name}_versions"

    def create(self) -> None:
        """Create both databases if they do not exist."""
        descriptions = {
            self.name: "Sales orders, customer history and their star schema",
            self._versions: f"The table versions that {self.name} shows",
        }
        for database, description in descriptions.items():
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` COMMENT {{about}} LOCATION {{root}}",
                about=description,
                root=self._root,
            )

    def show(self, table: Table, version: Version) -> None:
        """Register `version`, point the table's view at it and drop expired backing tables."""
        self.create()
        prefix = f"{table.name}_{zlib.crc32(self._root.encode()):08x}_v"
        backing_table = f"`{self._versions}`.`{prefix}{version.number:010d}`"
        self._register(backing_table, table, version)
        hidden_columns = [
            "write_id",
            *([] if table.layout.public else table.layout.partition_by),
        ]
        # A partition filter gives Spark accurate size statistics, so it can plan broadcast joins.
        self._spark.sql(
            f"CREATE OR REPLACE VIEW `{self.name}`.`{table.name}` AS"
            f" SELECT * EXCEPT ({', '.join(hidden_columns)}) FROM {backing_table} WHERE write_id IS NOT NULL"
        )
        registered_tables = self._spark.sql(
            f"SHOW TABLES IN `{self._versions}` LIKE '{prefix}*'"
        ).collect()
        for name in sorted(row.tableName for row in registered_tables)[
            :-_RETAINED_VERSIONS
        ]:
            # The table is external, so dropping it does not delete its files.
            self._spark.sql(f"DROP TABLE IF EXISTS `{self._versions}`.`{name}`")

    def _register(self, backing_table: str, table: Table, version: Version) -> None:
        columns = [
            f"`{field.name}` {field.dataType.simpleString()}"
            for field in version.schema
        ]
        partition_columns = [
            "write_id STRING",
            *[f"{key} BIGINT" for key in table.layout.partition_by],
        ]
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} ({', '.join(columns)}) USING parquet"
            f" PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {{data}}",
            data=table.data_uri,
        )
        if version.folders:
            partition_clauses = " ".join(map(_partition_clause, version.folders))
            self._spark.sql(
                f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {partition_clauses}"
            )


def _partition_clause(folder: str) -> str:
    assignments = [segment.replace("=", "='") + "'" for segment in folder.split("/")]
    return f"PARTITION ({', '.join(assignments)})"
