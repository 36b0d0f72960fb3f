"""Tables with atomic replace, append and partition replace, that never delete.

Plain overwrite deletes the old files before the new ones exist, so a failed
load would leave no warehouse at all. Here every write goes to a fresh folder
``<path>/commit=<n>_<random>``; only when Spark has committed it is a row
appended to the commit log ``<path>/_log`` (itself a Parquet table written by
Spark). An interrupted write is simply invisible and the previous version
stays readable. Three kinds of commit exist:

- ``overwrite``: the new folder is the whole table;
- ``append``: the new folder adds rows;
- ``partitions``: the new folder replaces the partitions it holds (for example
  some countries) and leaves the others as they were; the log records which
  partition values it replaced.

Readers see the commit folders as partitions of ``<path>`` (a ``commit``
column that is dropped again), so replaced partitions are skipped by partition
pruning, without reading their files. Files are never removed.

A table has one writer at a time (one job, or one streaming query); the writer
keeps the log it has read and extends it with its own commits instead of
reading it again after every write. Commits can carry a ``token`` (for
example a streaming batch id); committing a token that is already in the log
is a no-op, which makes replays idempotent.
"""

from __future__ import annotations

import datetime as _dt
import json
import operator
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_LOG_SCHEMA = (
    "version BIGINT, folder STRING, mode STRING, token STRING, committed_at TIMESTAMP, partitions STRING"
)
# Stands for a NULL partition value in the log.
_NULL = "\u0000null"


class Commit(NamedTuple):
    version: int
    folder: str
    mode: str
    token: str | None
    partitions: str | None


def partition_key_text(values) -> str:
    """The log's text for one tuple of partition values (strings or integers)."""
    return "\u0001".join(_NULL if v is None else str(v) for v in values)


def _partition_key(columns):
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit(_NULL)) for c in columns])


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = tuple(partition_by)
        self.fmt = fmt
        self._known_log: list[Commit] | None = None

    # -- commit log -------------------------------------------------------------
    def _log(self) -> list[Commit]:
        if self._known_log is None:
            try:
                rows = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.path}/_log").collect()
            except AnalysisException:
                rows = []
            self._known_log = sorted(Commit(r.version, r.folder, r.mode, r.token, r.partitions) for r in rows)
        return list(self._known_log)

    def _commit(self, entry: Commit) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = [(entry.version, entry.folder, entry.mode, entry.token, now, entry.partitions)]
        self.spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_log"
        )
        self._known_log = sorted(self._log() + [entry])

    def exists(self) -> bool:
        return bool(self._log())

    def current_version(self) -> int | None:
        log = self._log()
        return log[-1].version if log else None

    def has_token(self, token: str) -> bool:
        return any(c.token == token for c in self._log())

    def last_token(self) -> str | None:
        log = self._log()
        return log[-1].token if log else None

    def layout(self) -> dict[str, set[str]]:
        """Live folders, each with the partition keys later commits replaced."""
        live: dict[str, set[str]] = {}
        for commit in self._log():
            if commit.mode == "overwrite":
                live = {commit.folder: set()}
                continue
            if commit.mode == "partitions":
                replaced = set(json.loads(commit.partitions or "[]"))
                for hidden in live.values():
                    hidden |= replaced
            live[commit.folder] = set()
        return live

    def live_folders(self) -> list[str]:
        return list(self.layout())

    # -- reads --------------------------------------------------------------------
    def read(self, schema: str | None = None) -> DataFrame:
        layout = self.layout()
        if not layout:
            raise FileNotFoundError(f"table {self.path} has no committed version")
        return self._read(layout, schema)

    def _read(self, layout: dict[str, set[str]], schema: str | None) -> DataFrame:
        reader = self.spark.read.format(self.fmt).option("basePath", self.path)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load([f"{self.path}/{folder}" for folder in layout])
        hidden = [(folder.split("=", 1)[1], keys) for folder, keys in layout.items() if keys]
        if hidden:
            key = _partition_key(self.partition_by)
            dropped = [(F.col("commit") == commit) & key.isin(*sorted(keys)) for commit, keys in hidden]
            df = df.where(~F.coalesce(reduce(operator.or_, dropped), F.lit(False)))
        df = df.drop("commit")
        if schema is not None:
            df = df.select(*self.spark.createDataFrame([], schema).columns)
        return df

    def read_version(self, version: int, schema: str | None = None) -> DataFrame:
        """Only the rows written by one commit (for example one append)."""
        folders = [c.folder for c in self._log() if c.version == version]
        if not folders:
            raise FileNotFoundError(f"table {self.path} has no version {version}")
        return self._read({folders[0]: set()}, schema)

    def read_or_empty(self, schema: str) -> DataFrame:
        if not self.layout():
            return self.spark.createDataFrame([], schema)
        return self.read(schema)

    # -- writes -------------------------------------------------------------------
    def _write(self, df: DataFrame, mode: str, token: str | None, replaced: list | None = None) -> int | None:
        if token is not None and self.has_token(token):
            return None
        current = self.current_version()
        version = 0 if current is None else current + 1
        writer = df.write.format(self.fmt).mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        folder = f"commit={version}_{uuid.uuid4().hex[:8]}"
        writer.save(f"{self.path}/{folder}")
        partitions = None
        if mode == "partitions" and replaced is not None:
            partitions = json.dumps(sorted(partition_key_text(values) for values in replaced))
        elif mode == "partitions":
            written = self.spark.read.format(self.fmt).load(f"{self.path}/{folder}")
            keys = written.select(_partition_key(self.partition_by)).distinct().collect()
            partitions = json.dumps(sorted(r[0] for r in keys))
        self._commit(Commit(version, folder, mode, token, partitions))
        return version

    def overwrite(self, df: DataFrame, token: str | None = None) -> int | None:
        """Replace the table's contents in one commit; readers never see a partial table."""
        return self._write(df, "overwrite", token)

    def append(self, df: DataFrame, token: str | None = None) -> int | None:
        """Add rows in one commit; a repeated token is skipped."""
        return self._write(df, "append", token)

    def replace_partitions(self, df: DataFrame, token: str | None = None, partitions: list | None = None) -> int | None:
        """Replace the partitions present in ``df`` -- or, when given, exactly the
        ``partitions`` listed (tuples of partition values, strings or integers),
        so a partition can also be emptied; other partitions stay as they were.

        The partition values written are read back from the new folder and
        listed in the log (one entry per partition, a number bounded by the
        table's partitioning).
        """
        if not self.partition_by:
            return self.overwrite(df, token)
        return self._write(df, "partitions", token, partitions)


def compact(table: VersionedTable, schema: str | None = None, max_folders: int = 32) -> bool:
    """Rewrite the live rows into one folder once more than ``max_folders`` are live.

    Many small appends or partition replaces make every read list and open
    many folders; compaction is an ordinary overwrite commit of the same rows,
    so readers switch to the single new folder. Returns whether it ran.
    """
    if len(table.layout()) <= max_folders:
        return False
    table.overwrite(table.read(schema))
    return True
