"""A folder of Parquet tables with append and replace commits.

Each commit is a new sub-folder; a commit is visible once its ``_SUCCESS`` marker exists,
so a job that fails half-way leaves nothing visible and a reader never sees a folder that
is being written. ``replace`` writes a new snapshot (readers switch to it atomically by
name order); ``append`` adds a folder read together with the latest snapshot. Nothing
is ever deleted here: old snapshots stay until an operator removes them.

Commit folders are named ``{kind}-{tag}-{random}``; the tag orders commits. Batch jobs
use the commit time as tag; streaming jobs use the micro-batch id, so the state "before
batch b" is every commit tagged below b and a replayed batch can tell whether its own
commit already exists.

A table may also be stored by date. ``replace_dates`` then writes only the dates of the rows it
is given, and all other dates keep their files. Repeating a write that failed half-way gives the
same table.

Paths go through the Hadoop FileSystem API, so the store works on any shared file
system the cluster can reach.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickmart.session import scratch_path

#: Sub-folder of a table that is stored by date, and the column that names the date's folder.
BY_DATE, STORED_DATE = "by-date", "stored_date"


class RunInProgress(RuntimeError):
    """Another run of the same job is open."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    @contextmanager
    def one_run(self, job: str, hours: float = 6.0) -> Iterator[None]:
        """Hold the only run of ``job``, or raise ``RunInProgress``.

        Each run has a file of its own while it lasts; of runs that start together, the one whose
        file sorts first goes on. A run that was lost stops blocking others after ``hours``.
        """
        folder, now = f"{self.root}/_runs/{job}", int(time.time() * 1000)
        own = self._Path(f"{folder}/{now:015d}-{uuid.uuid4().hex}")
        self._fs.create(own).close()
        try:
            names = [st.getPath().getName() for st in self._fs.listStatus(self._Path(folder))]
            if any(now - hours * 3_600_000 < int(n.split("-")[0]) and n < own.getName() for n in names if "-" in n):
                raise RunInProgress(f"{job} is already running on {self.root}")
            yield
        finally:
            self._fs.delete(own, False)

    # ------------------------------------------------------------ listing
    def _commits(self, name: str) -> list[str]:
        base = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(base):
            return []
        out = []
        for st in self._fs.listStatus(base):
            p = st.getPath()
            if st.isDirectory() and self._fs.exists(self._Path(p, "_SUCCESS")):
                out.append(p.getName())
        return sorted(out)

    @staticmethod
    def _tag(commit: str) -> str:
        return commit.split("-")[1]

    def _visible(self, name: str, before: str | None = None) -> list[str]:
        commits = self._commits(name)
        if before is not None:
            commits = [c for c in commits if self._tag(c) < before]
        snaps = sorted((c for c in commits if c.startswith("s-")), key=self._tag)
        start = snaps[-1] if snaps else None
        keep = [start] if start else []
        start_tag = self._tag(start) if start else ""
        keep += [c for c in commits if c.startswith("a-") and self._tag(c) > start_tag]
        return keep

    def has_commit(self, name: str, tag: str) -> bool:
        return any(self._tag(c) == tag for c in self._commits(name))

    def read_commit(self, name: str, tag: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Only the rows committed under ``tag``."""
        parts = [c for c in self._commits(name) if self._tag(c) == tag]
        if not parts:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[f"{self.root}/{name}/{p}" for p in parts])

    def by_date(self, name: str) -> bool:
        """Whether the table is stored by date."""
        return self._fs.exists(self._Path(f"{self.root}/{name}/{BY_DATE}"))

    def exists(self, name: str) -> bool:
        return self.by_date(name) or bool(self._commits(name))

    def names(self) -> list[str]:
        base = self._Path(self.root)
        if not self._fs.exists(base):
            return []
        return sorted(st.getPath().getName() for st in self._fs.listStatus(base) if st.isDirectory()
                      and self.exists(st.getPath().getName()))

    # ------------------------------------------------------------ read / write
    def read(self, name: str, schema: T.StructType | None = None, before: str | None = None) -> DataFrame | None:
        """Current content (latest snapshot plus later appends), optionally as it was
        before the commit tag ``before``. A table that is stored by date has only its current content."""
        if self.by_date(name):
            return self.read_dates(name)
        parts = self._visible(name, before)
        if not parts:
            return None
        paths = [f"{self.root}/{name}/{p}" for p in parts]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def _new_commit(self, name: str, kind: str, tag: str | None = None) -> str:
        tag = tag or f"{int(time.time() * 1000):015d}"
        return f"{self.root}/{name}/{kind}-{tag}-{uuid.uuid4().hex[:8]}"

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None, tag: str | None = None) -> str:
        path = self._new_commit(name, "s", tag)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None, tag: str | None = None) -> str:
        path = self._new_commit(name, "a", tag)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def read_dates(self, name: str, since: dt.date | None = None, dates: list[dt.date] | None = None) -> DataFrame:
        """A table that is stored by date: all of it, from a date on, or some dates. Other files are not opened."""
        rows = self.spark.read.parquet(f"{self.root}/{name}/{BY_DATE}")
        if since is not None:
            rows = rows.where(F.col(STORED_DATE) >= F.lit(since))
        if dates is not None:
            rows = rows.where(F.col(STORED_DATE).isin(dates))
        return rows.drop(STORED_DATE)

    def replace_dates(self, name: str, rows: DataFrame, column: str = "trade_date") -> None:
        """Replace the dates that ``rows`` have with ``rows``; they may be computed from the table itself."""
        path = scratch_path(self.spark, f"{name}-dates")
        rows.write.parquet(path)
        fresh = self.spark.read.schema(rows.schema).parquet(path).withColumn(STORED_DATE, F.col(column))
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))  # a given number keeps small dates from sharing one task
        fresh.repartition(tasks, STORED_DATE).sortWithinPartitions(STORED_DATE, *[c for c in ("symbol",) if c in rows.columns]).write.mode(
            "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(STORED_DATE).parquet(f"{self.root}/{name}/{BY_DATE}")

    def merge_rows(self, name: str, rows: DataFrame, keys: list[str], column: str = "trade_date") -> None:
        """Put ``rows`` in place of those with the same keys; only their dates are read and written.

        Give it stored rows. Their different dates, at most one for each day of the calendar, go
        through the driver to choose the files.
        """
        dates = [r[0] for r in rows.select(column).distinct().collect()]
        if dates:
            others = self.read_dates(name, dates=dates).join(rows.select(*keys), keys, "left_anti")
            self.replace_dates(name, others.select(*rows.columns).unionByName(rows), column)

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        """Create an empty table with a fixed schema when the name has no commit yet."""
        if not self.exists(name):
            self.replace(name, self.spark.createDataFrame([], schema), tag="0" * 15)


def batch_tag(batch_id: int) -> str:
    """Commit tag of a micro-batch: zero-padded so tags sort like batch ids."""
    return f"{batch_id + 1:015d}"
