"""Table store: where the layers live and how each layer is written.

Tables are Parquet directories under one root.  On a cluster the root lies in
the shared warehouse (``spark.sql.warehouse.dir``); each landing source gets
its own namespace below it, so layers built from different sources never mix.

Write policies (each replaces the table's rows; none appends unless asked):

* ``replace``               - rows and schema both replaced (bronze).
* ``replace_merging_schema`` - rows replaced, schema becomes old plus new
  columns; old columns the new rows lack are kept as NULL (silver).
* ``replace_keeping_schema`` - rows replaced under the existing schema; new
  rows must fit it (gold).
* ``replace_partitioned``   - the whole table replaced, laid out in
  partition directories, files balanced per partition (fact table).
* ``append``                - rows added (incremental loads).

A replacing write never touches the files of the table it replaces: it goes to
a new version folder, which counts from the moment Spark marks it complete.
Readers take the newest complete version, so a result stays readable while later
runs write, and a write that stops half-way changes nothing.  Old versions stay
on storage until they expire (``tripmart.sources.versions``) or whoever keeps the
warehouse removes them.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


VERSION_FOLDER = re.compile(r"v\d{8}-[0-9a-f]{32}$")
#: Version folders that this process has made; no other folder is ever removed.
WRITTEN_HERE: set[str] = set()


class TableStore:
    """A namespace of Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, data_dir: str) -> "TableStore":
        """The namespace for tables built from the landing tables in ``data_dir``.

        The root is ``tripmart.warehouse`` when the session sets it, else the
        session's warehouse directory; the namespace name is the source
        folder's name plus a short digest of its full path.
        """
        base = spark.conf.get("tripmart.warehouse", None) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
        full = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
        tag = re.sub(r"[^A-Za-z0-9]+", "_", os.path.basename(full.rstrip("/")))
        digest = hashlib.sha1(full.encode("utf-8")).hexdigest()[:8]
        return cls(spark, f"{base.rstrip('/')}/tripmart/{tag}_{digest}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _folder(self, path: str):
        """Hadoop file system and path object of a folder, whatever its store."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def _versions(self, name: str) -> list[str]:
        """Names of the table's version folders, oldest first, complete or not."""
        fs, folder = self._folder(self.path(name))
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        return sorted(n for n in names if VERSION_FOLDER.match(n))

    def _is_complete(self, folder: str) -> bool:
        fs, marker = self._folder(f"{folder}/_SUCCESS")
        return fs.exists(marker)

    def location(self, name: str) -> str:
        """Newest complete version of a replaced table; a table that only grows lies in its own folder."""
        folders = (f"{self.path(name)}/{version}" for version in reversed(self._versions(name)))
        return next(filter(self._is_complete, folders), self.path(name))

    def complete_versions(self, name: str) -> list[str]:
        """Folders of all complete versions, oldest first."""
        return [f for f in (f"{self.path(name)}/{version}" for version in self._versions(name)) if self._is_complete(f)]

    def modified_at(self, path: str) -> int:
        """Milliseconds since 1970 at which a file was last written."""
        fs, file = self._folder(path)
        return fs.getFileStatus(file).getModificationTime()

    def remove_folder(self, path: str) -> None:
        """Remove a version folder that this process has made."""
        if path not in WRITTEN_HERE:
            raise ValueError(f"{path} was not written here")
        fs, folder = self._folder(path)
        fs.delete(folder, True)

    def new_version(self, name: str) -> str:
        """Path of a version folder that no other write uses."""
        last = max([int(v[1:9]) for v in self._versions(name)], default=0)
        path = f"{self.path(name)}/v{last + 1:08d}-{uuid.uuid4().hex}"
        WRITTEN_HERE.add(path)
        return path

    def schema(self, name: str) -> T.StructType | None:
        """Schema of a stored table, or None when it does not exist."""
        try:
            return self.read(name).schema
        except AnalysisException:
            return None

    def exists(self, name: str) -> bool:
        return self.schema(name) is not None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.location(name))

    # -- tables by name ---------------------------------------------------

    @property
    def database(self) -> str:
        """Catalog database of this namespace's tables."""
        return os.path.basename(self.root)

    def register(self, names: list[str], database: str | None = None) -> None:
        """Make stored tables readable by name, as ``<database>.<table>``."""
        for name in names:
            self.name_version(name, self.location(name), database)

    def name_version(self, name: str, location: str, database: str | None = None) -> None:
        """Let a name read the table version at ``location``, until the name is given to another.

        Each name is a view that is replaced in one step, so a query by name
        never finds a table half-way between two versions.
        """
        database = database or self.database
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT * FROM parquet.`{location}`")

    def named_versions(self, databases: list[str] | None = None) -> set[str]:
        """Version folders that the names in ``databases`` (default: this namespace's) read."""
        found = set()
        for database in databases or [self.database]:
            for view in self.spark.sql(f"SHOW VIEWS IN `{database}`").collect():
                if view.isTemporary:
                    continue
                details = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{view.viewName}`").collect()
                text = next((row.data_type for row in details if row.col_name == "View Text"), "")
                found |= {match.group() for match in re.finditer(VERSION_FOLDER.pattern.rstrip("$"), text)}
        return found

    # -- write policies -------------------------------------------------

    def replace(self, df: DataFrame, name: str, max_files: int | None = None) -> None:
        """Replace rows and schema.  ``max_files`` caps the number of data files."""
        if max_files is not None:
            df = compact(df, max_files)
        df.write.parquet(self.new_version(name))

    def replace_merging_schema(self, df: DataFrame, name: str) -> None:
        """Replace rows; keep old columns the new rows lack, as NULL."""
        old = self.schema(name)
        if old is not None:
            df = merge_schema(df, old)
        df.write.parquet(self.new_version(name))

    def replace_keeping_schema(self, df: DataFrame, name: str) -> None:
        """Replace rows under the existing schema; raise if the rows do not fit it."""
        old = self.schema(name)
        if old is not None:
            df = conform_to_schema(df, old, name)
        df.write.parquet(self.new_version(name))

    def replace_partitioned(self, df: DataFrame, name: str, by: list[str]) -> None:
        """Replace the whole table, laid out in one directory per value of ``by``.

        The rebalance hint lets adaptive execution split a large partition
        value over several tasks and merge small ones, so each directory gets
        a few right-sized files instead of one file per task or one huge task.
        """
        (
            df.hint("rebalance", *by)
            .write.partitionBy(*by)
            .parquet(self.new_version(name))
        )

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))


def compact(df: DataFrame, max_files: int) -> DataFrame:
    """Cap the number of output files without collapsing upstream parallelism.

    ``coalesce`` alone would also shrink the tasks that compute ``df``; a
    round-robin repartition keeps the upstream work wide and spreads rows
    evenly over at most ``max_files`` writers.
    """
    if df.rdd.getNumPartitions() <= max_files:
        return df
    return df.repartition(max_files)


def merge_schema(df: DataFrame, old: T.StructType) -> DataFrame:
    """New columns first in their order, then old columns the new rows lack as NULL."""
    present = set(df.columns)
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in old.fields if f.name not in present]
    return df.select(*df.columns, *extra)


def conform_to_schema(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Select ``df`` in the stored column order; new or missing columns are an error."""
    new_cols = set(df.columns)
    old_cols = [f.name for f in schema.fields]
    missing = [c for c in old_cols if c not in new_cols]
    added = [c for c in df.columns if c not in set(old_cols)]
    if missing or added:
        raise ValueError(
            f"rows do not fit the schema of {name}: missing {missing}, not in schema {added}"
        )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored dataset by path in the given format."""
    return spark.read.format(fmt).load(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table registered in the session catalog."""
    return spark.table(name)


def checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session leaves it unset (a local session), ``fallback`` is used
    and recorded as the session's checkpoint folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
