"""A partitioned Parquet table with atomic commits.

Spark's built-in overwrite deletes the old data before the new data is in place. Instead, each
write goes to a new directory, and a commit then atomically switches the table to it. Readers and
interrupted jobs always see a consistent snapshot, and an update reads and writes only the
affected partitions.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.errors import MissingTableError
from ordermill.operators.joins import union_all
from ordermill.paths import resolve_hadoop_path, to_sql_literal
from ordermill.session import cached, create_small_df
from ordermill.storage.commits import Commit, CommitLog
from ordermill.storage.layouts import Layout

# A partition that has accumulated this many writes is compacted on the next append.
MAX_APPENDS = 32
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A single-writer table stored at ``path``.

    Keys used for lookups or replacement must include the source columns of ``partition_by``.
    Tables that share a ``log`` can be committed together atomically.

    Writes accept ``progress`` metadata, such as a batch ID, which is committed with the data. A
    write is skipped if its progress matches the table's current progress. This makes writes
    idempotent, so an interrupted job can safely retry its last step.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        description: str = "",
        partition_by: Layout | None = None,
        log: CommitLog | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self._data = f"{path}/data"
        self._description = description
        self._layout = dict(partition_by or {})
        self._log = log or CommitLog(spark, f"{path}/commits")
        self._own_folders: set[str] = set()

    @property
    def current(self) -> Commit:
        return self._log.latest().tables.get(self.name, Commit())

    @property
    def exists(self) -> bool:
        return self.current.version > 0

    @property
    def progress(self) -> dict:
        return self.current.progress

    def read(
        self, commit: Commit | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the snapshot at ``commit`` (default: latest). Later writes do not affect it."""
        commit = commit or self.current
        if commit.schema is None:
            raise MissingTableError(f"No table has been written to {self.path} yet.")
        schema = StructType.fromJson(commit.schema).toNullable()
        if paths := [
            f"{self._data}/{folder}" for folder in _partition_dirs(commit, partitions)
        ]:
            reader = self.spark.read.schema(schema).option("basePath", self._data)
            return reader.parquet(*paths).to(schema)
        return create_small_df(self.spark, [], schema)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows in ``df``."""
        segments = [
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(expr.cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name, expr in self._layout.items()
        ]
        return [
            name
            for (name,) in df.select(F.concat_ws("/", *segments)).distinct().collect()
        ]

    def near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows in ``df`` map to."""
        return self.read(partitions=self.partitions_of(df))

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return stored rows matching the distinct keys in ``keys_df``, using a null-safe join."""
        return _join_on_keys(self.near(keys_df), keys_df, "left_semi")

    def without_stored(
        self, df: DataFrame, *key_cols: str, keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows of the deduplicated ``df`` whose key is not yet in the table.

        ``keys_like`` is an optional DataFrame with the same keys as ``df`` that is cheaper to read.
        """
        if not self.exists:
            return df
        existing_df = self.near(df if keys_like is None else keys_like)
        return _join_on_keys(df, existing_df.select(*key_cols), "left_anti")

    def draft(self, df: DataFrame) -> Commit:
        """Stage a full overwrite so that it can be validated before :meth:`commit`."""
        return self._next_commit(self.current, self.current.partitions, df, None)

    def commit(self, draft: Commit) -> None:
        """Commit a staged write as the current snapshot."""
        self._log.add({self.name: draft})

    def overwrite(self, df: DataFrame, progress: dict | None = None) -> None:
        """Replace all rows."""
        self.replace(self.current.partitions, df, progress)

    def replace(
        self, partitions: Collection[str], df: DataFrame, progress: dict | None = None
    ) -> None:
        """Drop ``partitions`` and append ``df``, whose rows may belong to any partition."""
        if not self._has_reached(progress):
            self.commit(self._next_commit(self.current, partitions, df, progress))

    def append(self, df: DataFrame, progress: dict | None = None) -> None:
        """Append rows, compacting any partition that has reached :data:`MAX_APPENDS` writes."""
        to_compact = [
            name
            for name, writes in self.current.partitions.items()
            if len(writes) >= MAX_APPENDS
        ]
        if to_compact:
            df = union_all([self.read(partitions=to_compact), df]).hint("rebalance")
        self.replace(to_compact, df, progress)

    def replace_where(
        self, condition: Column, df: DataFrame, progress: dict | None = None
    ) -> None:
        """Delete the rows matching ``condition`` and insert ``df``."""
        affected = (
            self.partitions_of(self.read().filter(condition)) if self.exists else []
        )
        if affected:
            retained_df = self.read(partitions=affected).filter(
                ~condition.eqNullSafe(True)
            )
            df = union_all([retained_df, df])
        self.replace(affected, df, progress)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, progress: dict | None = None
    ) -> None:
        """Delete the rows matching the distinct keys in ``keys_df`` and insert ``df``.

        ``keys_df`` is read twice and should be materialized or cached. New columns in ``df`` are
        added to the table schema.
        """
        affected = []
        if self.exists:
            affected = self.partitions_of(keys_df)
            df = union_all(
                [
                    _join_on_keys(self.read(partitions=affected), keys_df, "left_anti"),
                    df,
                ]
            )
        self.replace(affected, df, progress)

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], progress: dict | None = None
    ) -> None:
        """Upsert ``df`` on ``key_cols``. ``df`` should be materialized or cached."""
        self.replace_keys(df.select(*key_cols), df, progress)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: dict | None = None,
    ) -> None:
        """Merge ``df`` (one row per key); ``combine`` reduces existing and new rows by key."""
        if not self.exists:
            self.overwrite(df, progress)
            return
        with cached(df):
            affected = self.partitions_of(df)
            self.replace(
                affected,
                combine(union_all([self.read(partitions=affected), df])),
                progress,
            )

    def superseded_files(self, retention: timedelta = timedelta(0)) -> DataFrame:
        """Return the ``path``, ``length`` and ``modificationTime`` of unreferenced data files.

        These come from snapshots superseded more than ``retention`` ago and from interrupted
        writes. The table's owner may delete them while no job is writing to the table.
        """
        commits = [
            entry.tables.get(self.name, Commit())
            for entry in self._log.within(retention)
        ]
        live = {
            f"{self._data}/{folder}"
            for commit in commits
            for folder in _partition_dirs(commit)
        }
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(self._data).drop("content")
        return (
            files_df.join(reader.load(sorted(live)), "path", "left_anti")
            if live
            else files_df
        )

    def erase_own_superseded(self) -> None:
        """Delete directories written by this instance that the current snapshot does not use."""
        superseded = self._own_folders - set(_partition_dirs(self.current))
        for folder in superseded:
            fs, hadoop_path = resolve_hadoop_path(self.spark, f"{self._data}/{folder}")
            fs.delete(hadoop_path, True)
        self._own_folders -= superseded

    def select_sql(self, partitions: Collection[str] | None = None) -> str:
        """Build a view's SELECT over the current snapshot, optionally limited to ``partitions``."""
        commit = self.current
        column_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(commit.schema)
        }
        folders = _partition_dirs(commit, partitions)
        columns = [
            f"CAST({name if folders else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in column_types.items()
        ]
        if not folders:
            return f"SELECT {', '.join(columns)} WHERE false"
        pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        relation = f"parquet.`{self._data}/{pattern}` WITH (basePath = {to_sql_literal(self._data)})"
        return f"SELECT {', '.join(columns)} FROM {relation}"

    def _has_reached(self, progress: dict | None) -> bool:
        return bool(progress) and progress.items() <= self.progress.items()

    def _next_commit(
        self,
        base: Commit,
        dropped: Collection[str],
        df: DataFrame,
        progress: dict | None,
    ) -> Commit:
        write_dir = f"write=v{base.version + 1}-{uuid.uuid4().hex}"
        partitions = {
            name: base.partitions[name] for name in base.partitions.keys() - dropped
        }
        for name in self._write(df, f"{self._data}/{write_dir}"):
            partitions[name] = [*partitions.get(name, []), write_dir]
            self._own_folders.add(_folder(write_dir, name))
        return Commit(
            version=base.version + 1,
            partitions=partitions,
            schema=df.schema.jsonValue(),
            description=self._description or base.description,
            progress={**base.progress, **(progress or {})},
        )

    def _write(self, df: DataFrame, output_path: str) -> list[str]:
        """Write ``df`` to a new directory and return the names of the partitions written."""
        if not self._layout:
            df.write.parquet(output_path)
            return [""]
        cols = list(self._layout)
        derived_cols = {
            name: expr for name, expr in self._layout.items() if name not in df.columns
        }
        df.withColumns(derived_cols).hint("rebalance", *cols).write.partitionBy(
            *cols
        ).parquet(output_path)
        fs, pattern = resolve_hadoop_path(self.spark, output_path + "/*=*" * len(cols))
        paths = [status.getPath().toString() for status in fs.globStatus(pattern)]
        return ["/".join(path.split("/")[-len(cols) :]) for path in paths]


def _folder(write_dir: str, partition: str) -> str:
    return f"{write_dir}/{partition}".rstrip("/")


def _partition_dirs(
    commit: Commit, partitions: Collection[str] | None = None
) -> list[str]:
    names = (
        commit.partitions
        if partitions is None
        else commit.partitions.keys() & partitions
    )
    return sorted(
        _folder(write, name) for name in names for write in commit.partitions[name]
    )


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on all columns of ``keys_df`` using null-safe equality.

    Unless the keys are broadcast, a null-safe join reshuffles both sides. Adaptive query execution
    can then split skewed partitions, so there is no need to sample the stored keys.
    """
    aliases = {name: f"_other_{name}" for name in keys_df.columns}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return df.join(keys_df.withColumnsRenamed(aliases), conditions, how)
