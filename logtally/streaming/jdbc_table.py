"""Keyed alarm tables in a relational database, written through Spark's JDBC connector.

A micro-batch is written to a staging table and merged from there in one statement, so
a reader sees all of it or nothing and a replayed batch changes nothing.  The statement
is MySQL's; the driver belongs on the cluster's class path.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def merge_statement(table: str, staging: str, columns: Sequence[str], key: Sequence[str], version: str | None = None) -> str:
    """Insert the staged rows or replace stored ones with the same key.

    With ``version``, a stored row stays where its version is greater.
    """
    # Assignments run from left to right, so the version is replaced after what depends on it.
    changed = sorted((c for c in columns if c not in key), key=lambda c: c == version)
    newer = f"IF(VALUES(`{version}`) >= `{table}`.`{version}`, VALUES(`{{0}}`), `{table}`.`{{0}}`)" if version else "VALUES(`{0}`)"
    names = ", ".join(f"`{c}`" for c in columns)
    updates = ", ".join(f"`{c}` = {newer.format(c)}" for c in changed)
    return f"INSERT INTO `{table}` ({names}) SELECT {names} FROM `{staging}` ON DUPLICATE KEY UPDATE {updates}"


class JdbcTable:
    """A keyed table that streaming sinks write to, in place of a table of files."""

    def __init__(self, spark: SparkSession, url: str, table: str, key: Sequence[str], version: str | None = None,
                 properties: dict[str, str] | None = None):
        self.spark, self.url, self.table, self.key, self.version = spark, url, table, tuple(key), version
        self.properties = properties or {}

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=self.properties)

    def upsert(self, rows: DataFrame) -> None:
        """Merge ``rows``; those with a NULL in their key never reach the table."""
        staging = f"{self.table}_staging"
        rows.dropna(subset=list(self.key)).write.jdbc(self.url, staging, mode="overwrite", properties=self.properties)
        jvm = self.spark.sparkContext._jvm
        settings = jvm.java.util.Properties()
        for name, value in self.properties.items():
            settings.setProperty(name, value)
        with closing(jvm.java.sql.DriverManager.getConnection(self.url, settings)) as connection:
            statement = merge_statement(self.table, staging, rows.columns, self.key, self.version)
            connection.createStatement().executeUpdate(statement)
