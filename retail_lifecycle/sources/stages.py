"""Stage tables: stored results that later stages and reports read back.

Every write goes to a new version folder under the store's root. Only after
Spark has committed the files is the version recorded in the store's commit
log and the catalog table pointed at it, so a reader sees either the old or
the new version, a failed write leaves the previous version readable, and a
rerun replaces a table whole instead of adding a second copy. The commit log
(one small JSON file per commit, each in its own folder under the same root) also tells a restarted
job which stages of a run are already done.

The root should be a shared folder (the warehouse or checkpoint folder of the
cluster); :meth:`StageStore.for_session` derives one from the session.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("run_key", T.StringType()),
    T.StructField("committed_at", T.StringType()),
])


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, ``spark.checkpoint.dir``.

    A session without one (a test, a notebook) falls back to
    ``<warehouse>/_checkpoints``. Streaming checkpoints live here so that a
    restarted application finds them again.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return folder.rstrip("/")


def _new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class StageStore:
    """Versioned Parquet stage tables under ``root``, registered in ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "retail"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        # Commits made through this object, so reading them back needs no log scan.
        self._written: dict[tuple[str, str | None], dict] = {}
        # Versions made through this object, the only ones that it may remove.
        self._made: dict[str, list[dict]] = {}

    @classmethod
    def for_session(cls, spark: SparkSession, database: str = "retail") -> "StageStore":
        """A store in the session's warehouse folder, ``<warehouse>/<database>_stages``."""
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        return cls(spark, f"{warehouse}/{database}_stages", database)

    # -- commit log -----------------------------------------------------------
    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commit_log"

    def _log(self) -> DataFrame:
        """Commits whose version still exists; a removed one has a second record, without a path."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", "true").json(self._log_path)
            return log.join(log.where(F.col("path").isNull()).select("version"), "version", "left_anti").select(*log.columns)
        except Exception as err:  # no commit yet: the folder does not exist
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], _LOG_SCHEMA)
            raise

    def _record(self, table: str, version: str, path: str | None, description: str, run_key: str | None) -> None:
        values = (table, version, path, description, run_key, dt.datetime.now(dt.timezone.utc).isoformat())
        row = self.spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name)
                                           for v, f in zip(values, _LOG_SCHEMA.fields)])
        # A folder for each record: jobs that commit at the same time would share, and remove, one temporary folder.
        row.write.json(f"{self._log_path}/{version}-{uuid.uuid4().hex[:8]}")

    def entries(self, table: str) -> DataFrame:
        """Commit records of ``table``: version, path, description, run key, time."""
        return self._log().where(F.col("table") == table)

    def latest(self, table: str, run_key: str | None = None) -> dict | None:
        """The newest committed version of ``table`` (for ``run_key`` if given)."""
        mine = self._written.get((table, run_key))
        if mine is not None:
            return mine
        log = self._log().where(F.col("table") == table)
        if run_key is not None:
            log = log.where(F.col("run_key") == run_key)
        rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        return rows[0].asDict() if rows else None

    def is_done(self, table: str, run_key: str) -> bool:
        return self.latest(table, run_key) is not None

    # -- catalog ----------------------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _register(self, table: str, path: str, description: str) -> None:
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        name = self.qualified(table)
        known = spark.catalog.tableExists(name)
        if known and spark.table(name).dtypes != spark.read.parquet(path).dtypes:
            # Only the catalog entry goes; the files of an external table stay.
            spark.sql(f"DROP TABLE {name}")
            known = False
        if known:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_sql_string(path)}")
            spark.sql(f"REFRESH TABLE {name}")
        else:
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {_sql_string(path)}")
        spark.sql(f"COMMENT ON TABLE {name} IS {_sql_string(description)}")

    # -- public -----------------------------------------------------------------
    def write(self, df: DataFrame, table: str, description: str,
              sort_by: Sequence[str | Column] = (), run_key: str | None = None) -> DataFrame:
        """Replace ``table`` whole with ``df``; return the stored rows as read back.

        ``sort_by`` sorts rows within each written file, so Parquet min/max
        statistics let later filters on those columns skip row groups.
        """
        version = _new_version()
        path = f"{self.root}/{table}/{version}"
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.parquet(path)
        self._record(table, version, path, description, run_key)
        entry = {"table": table, "version": version, "path": path, "description": description,
                 "run_key": run_key}
        self._written[(table, run_key)] = entry
        self._written[(table, None)] = entry
        self._made.setdefault(table, []).append(entry)
        self._register(table, path, description)
        return self.spark.read.parquet(path)

    def read(self, table: str, order_by: Sequence[str | Column] = (), run_key: str | None = None) -> DataFrame:
        """Read the current version of ``table``, optionally in report order."""
        entry = self.latest(table, run_key)
        if entry is None:
            raise LookupError(f"stage table {table!r} has no committed version under {self.root}")
        df = self.spark.read.parquet(entry["path"])
        return df.orderBy(*order_by) if order_by else df

    def remove_replaced(self, tables: Sequence[str]) -> None:
        """Remove the files of versions that this object wrote and has replaced since.

        DataFrames that still read such a version fail from then on. Versions of
        other runs stay; :meth:`replaced` lists them.
        """
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            made = self._made.get(table, [])
            while len(made) > 1:
                entry = made[0]
                # The record comes first: a stop in between leaves files that nothing reads.
                self._record(table, entry["version"], None, entry["description"], entry["run_key"])
                folder = jvm.org.apache.hadoop.fs.Path(entry["path"])
                folder.getFileSystem(conf).delete(folder, True)
                self._written = {k: e for k, e in self._written.items() if e["version"] != entry["version"]}
                made.pop(0)

    def replaced(self, tables: Sequence[str]) -> DataFrame:
        """Versions of ``tables`` that a newer one has replaced and whose files are still there: table, path."""
        log = self._log().where(F.col("table").isin(*tables))
        newest = log.groupBy("table").agg(F.max("version").alias("newest"))
        return log.join(newest, "table").where(F.col("version") < F.col("newest")).select("table", "path")

    def describe(self, table: str) -> str | None:
        """The recorded description of ``table``'s current version."""
        entry = self.latest(table)
        return entry["description"] if entry else None


def materialize_stage(store: StageStore, df: DataFrame, table: str, description: str,
                      sort_by: Sequence[str | Column] = ()) -> DataFrame:
    """Replace a stage table whole, record its description, sort rows within files."""
    return store.write(df, table, description, sort_by)


def read_stage(store: StageStore, table: str, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """Read a stored stage back in report order."""
    return store.read(table, order_by)
