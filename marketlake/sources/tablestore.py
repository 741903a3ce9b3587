"""Versioned Parquet tables with validate-then-publish semantics.

Plain Parquet has no MERGE and overwriting a table from a read of itself
destroys it, so every change is written as a new version folder
``<root>/<table>/v000001`` and published by an empty marker file in it.  Readers
take the newest marked version, so a rejected or interrupted load leaves the
earlier version readable.  Several tables that belong together are released
together: a release lists the version of each, and its readers never see one
table of a load without the others.  One writer per table is assumed.

Catalog names are views over a version's files.  Every session looks the text of
a view up again for each query, so all of them see the latest version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: An empty file in a version's folder that makes the version readable.  It is never changed or
#: removed, so a load that stops at any moment leaves the earlier version published.
MARKER = "_PUBLISHED"
#: The table that lists the versions released together, one row per table.
RELEASES = "_releases"


class ValidationError(RuntimeError):
    """A table failed validation and was not published."""

    def __init__(self, table: str, violations: list[str]):
        self.table = table
        self.violations = violations
        super().__init__(f"{table} not published: " + "; ".join(violations))


class TableStore:
    """A folder of versioned tables, optionally registered in a catalog namespace."""

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        if namespace:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def _versions(self, table: str) -> list[int]:
        p, fs = self._fs(f"{self.root}/{table}")
        if not fs.exists(p):
            return []
        out = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
                out.append(int(name[1:]))
        return sorted(out)

    # -- public API ------------------------------------------------------------
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def current_path(self, table: str) -> str | None:
        """Folder of the published version, or None when the table was never published."""
        for version in reversed(self._versions(table)):
            path = f"{self.root}/{table}/v{version:06d}"
            if self._exists(f"{path}/{MARKER}"):
                return path
        return None

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    def tables(self, folder: str) -> list[str]:
        """The published tables directly under a folder of the store, by name."""
        p, fs = self._fs(f"{self.root}/{folder}")
        names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(n for n in names if self.exists(f"{folder}/{n}"))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The published version; an empty frame of ``schema`` when never published."""
        path = self.current_path(table)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {table} has no published version under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def publish(self, table: str, df: DataFrame,
                validate: Callable[[DataFrame], list[str]] | None = None) -> str:
        """Write ``df`` as a new version, validate the written rows, then publish it.

        ``validate`` receives the written version and returns violation texts;
        any violation raises :class:`ValidationError` and the earlier version
        stays published.  Returns the published folder.
        """
        versions = self._versions(table)
        version = (versions[-1] if versions else 0) + 1
        name = f"v{version:06d}"
        path = f"{self.root}/{table}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written = self.spark.read.parquet(path)
        if validate is not None:
            violations = validate(written)
            if violations:
                raise ValidationError(table, violations)
        marker, fs = self._fs(f"{path}/{MARKER}")
        fs.create(marker, False).close()
        self._register(table, path)
        return path

    def _register(self, table: str, path: str) -> None:
        """Point the catalog name of a table at a version, with the version's schema."""
        if self.namespace:
            self.spark.sql(f"CREATE OR REPLACE VIEW `{self.namespace}`.`{table}` AS SELECT * FROM parquet.`{path}`")

    def register_all(self, tables) -> None:
        """Register the published versions of ``tables`` in the catalog namespace."""
        for t in tables:
            path = self.current_path(t)
            if path:
                self._register(t, path)

    # -- releases ----------------------------------------------------------------
    def release(self, tables: Sequence[str], namespace: str | None = None) -> None:
        """Make the newest versions of several tables visible together.

        With ``namespace`` their catalog names follow, one right after the other.
        """
        paths = [(t, self.current_path(t)) for t in tables]
        self.publish(RELEASES, self.spark.createDataFrame(paths, "table_name string, path string"))
        if namespace:
            TableStore(self.spark, self.root, namespace).register_all(tables)

    def released(self) -> dict[str, str]:
        """The folder of each table in the newest release; empty before the first one."""
        if not self.exists(RELEASES):
            return {}
        return {r["table_name"]: r["path"] for r in self.read(RELEASES).collect()}
