"""Incrementally loaded Parquet tables with atomic commits.

Each load writes its rows to new directories, then lists the table's active directories in a small
numbered commit file. Nothing is overwritten, so a run that fails before committing leaves the table
unchanged, and readers never see a partial write. Concurrent writers are not supported.

Tables are merge-on-read: loads append without reading existing data, and rows with the same key are
merged at read time. Once a partition has accumulated many directories, the newest and smallest are
compacted into one, which persists the merged rows.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cratebook.files import HadoopDirectory
from cratebook.session import unsorted_writes

_PARTITION_COLUMN = "part"
_COMPACTION_THRESHOLD = 8
_MIN_BUCKETS = 16


class LoadId(NamedTuple):
    """Idempotency key for a load. `number` must increase within each `feed`.

    `counter` identifies the source of the sequence numbers. Loads from a different counter are
    rejected because the sequence may have restarted.
    """

    feed: str
    number: int = 0
    counter: str = ""


@dataclass
class _Commit:
    schema: str
    buckets: int = _MIN_BUCKETS
    needs_combining: bool = False
    number: int = 0
    # Ordered from oldest to newest.
    folders: list[str] = field(default_factory=list)
    last_loads: dict[str, int] = field(default_factory=dict)
    counters: dict[str, str] = field(default_factory=dict)
    note: str | None = None


class StoredTable:
    """The table at `path`, as of its latest commit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        *,
        partition_by: Column | None = None,
        bucket_by: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        """Open an existing table, or initialize an empty one with `schema`.

        The table is partitioned by `partition_by`, whose values must be non-null and contain only
        letters, digits and hyphens. Alternatively, it is hash-bucketed by the `bucket_by` columns,
        with one bucket per shuffle partition of the session that creates it (minimum 16).

        `combine` merges related rows, such as those sharing a key, which must be in the same
        partition. It must return the same result if any subset of the rows was already merged.
        """
        self._spark = spark
        self.path = path
        self._combine = combine
        self._commits = HadoopDirectory(spark, f"{path}/_commits")
        commit_number = self._last_commit_number()
        if commit_number:
            self._state = _Commit(
                **json.loads(self._commits.read_text(_commit_file_name(commit_number)))
            )
        elif schema is None:
            raise FileNotFoundError(f"No stored table at {path}")
        else:
            num_buckets = max(
                _MIN_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
            schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
            self._state = _Commit(
                schema_ddl, num_buckets, needs_combining=combine is not None
            )
        if combine is not None and not self._state.needs_combining:
            raise ValueError(
                f"{path} was not laid out for combining; start over in a new folder"
            )
        bucket = pmod(xxhash64(*bucket_by), self._state.buckets) if bucket_by else None
        self._partition = bucket if partition_by is None else partition_by

    @property
    def note(self) -> str | None:
        """The most recent metadata string committed with a load."""
        return self._state.note

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits.

        Raises `ValueError` if rows need merging and the table was opened without `combine`.
        """
        merged_dirs, unmerged_dirs = [], []
        for partition, dirs in self._by_partition().items():
            if partitions is None or partition in partitions:
                needs_merge = self._state.needs_combining and len(dirs) > 1
                (unmerged_dirs if needs_merge else merged_dirs).extend(dirs)
        df = self._read_folders(merged_dirs)
        if not unmerged_dirs:
            return df
        return df.unionByName(
            self._combined(self._read_folders(unmerged_dirs)).to(df.schema)
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` map to."""
        if not self._state.folders:
            return self.read()
        partitions = df.select(self._partition.cast("string")).distinct().collect()
        return self.read({row[0] for row in partitions})

    def has(self, load_id: LoadId | None) -> bool:
        """Return whether `load_id` was already applied. Raises if its feed's counter changed."""
        if load_id is None:
            return False
        if self._state.counters.get(load_id.feed, load_id.counter) != load_id.counter:
            raise ValueError(
                f"{self.path} was filled by {self._state.counters[load_id.feed]}, not {load_id.counter}."
                " If a checkpoint was lost, restore it or start over in a new folder."
            )
        return self._state.last_loads.get(load_id.feed, -1) >= load_id.number

    def merge(
        self, df: DataFrame, load_id: LoadId | None = None, note: str | None = None
    ) -> None:
        """Append `df` to the table, to be merged with existing rows by `combine` if it is set."""
        if not self.has(load_id):
            dirs_to_compact = [
                path
                for dirs in self._by_partition().values()
                for path in self._to_fold(dirs)
            ]
            self._commit(df, dirs_to_compact, dirs_to_compact, load_id, note)

    def replace(
        self, df: DataFrame, load_id: LoadId | None = None, note: str | None = None
    ) -> None:
        """Replace the entire contents of the table with `df`."""
        if not self.has(load_id):
            self._commit(df, [], self._state.folders, load_id, note)

    def compact(self) -> None:
        """Compact each partition into one directory of merged rows. `read` results don't change."""
        self.replace(self._read_folders(self._state.folders).hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the latest commit, for a retention job to expire.

        Call this only when no load is running, as uncommitted directories also appear unused.
        """
        load_dirs = [
            name
            for name in HadoopDirectory(self._spark, self.path).names()
            if name != "_commits"
        ]
        written_dirs = {path for name in load_dirs for path in self._folders_in(name)}
        return [
            f"{self.path}/{path}"
            for path in sorted(written_dirs - set(self._state.folders))
        ]

    def _by_partition(self) -> dict[str, list[str]]:
        dirs_by_partition = defaultdict(list)
        for path in self._state.folders:
            dirs_by_partition[path.rpartition("=")[2]].append(path)
        return dirs_by_partition

    def _to_fold(self, dirs: list[str]) -> list[str]:
        """Select the directories to compact once a partition reaches the compaction threshold.

        Takes the oldest directory that is no larger than all newer ones combined, plus those newer
        ones. If there is no such directory, takes the two newest.
        """
        if len(dirs) < _COMPACTION_THRESHOLD:
            return []
        sizes = list(map(HadoopDirectory(self._spark, self.path).size, dirs))
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return dirs[next(start_indices, -2) :]

    def _combined(self, df: DataFrame) -> DataFrame:
        if self._combine is None and self._state.needs_combining:
            raise ValueError(f"Open {self.path} through the job that combines its rows")
        return df if self._combine is None else self._combine(df)

    def _read_folders(self, dirs: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{path}" for path in dirs]
        df = self._spark.read.schema(self._state.schema).parquet(*paths)
        # limit(0) lets the optimizer prune an empty table from joins and unions.
        return df if paths else df.limit(0)

    def _folders_in(self, load_dir: str) -> list[str]:
        names = HadoopDirectory(self._spark, f"{self.path}/{load_dir}").names()
        return [
            f"{load_dir}/{name}"
            for name in names
            if name.startswith(f"{_PARTITION_COLUMN}=")
        ]

    def _commit(
        self,
        df: DataFrame,
        dirs_to_compact: Sequence[str],
        dirs_to_remove: Sequence[str],
        load_id: LoadId | None,
        note: str | None,
    ) -> None:
        old_state = self._state
        commit_number = self._state.number + 1
        load_dir = f"load-{commit_number}-{uuid.uuid4().hex}"
        # Starting the union from the table's DataFrame moves a micro-batch into the table's
        # session. A stateful stream's session has AQE disabled, which also disables rebalancing.
        existing_df = self._read_folders(dirs_to_compact)
        merged_df = self._combined(
            existing_df.unionByName(df.to(existing_df.schema))
        ).to(existing_df.schema)
        # Rebalancing coalesces small files and splits a skewed partition across several tasks.
        if self._partition is None:
            balanced_df = merged_df.hint("rebalance") if dirs_to_compact else merged_df
            output_df = balanced_df.withColumn(_PARTITION_COLUMN, lit(0))
        else:
            output_df = merged_df.withColumn(_PARTITION_COLUMN, self._partition).hint(
                "rebalance", _PARTITION_COLUMN
            )
        with unsorted_writes(self._spark):
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(
                f"{self.path}/{load_dir}"
            )

        removed_dirs = set(dirs_to_remove)
        active_dirs = [
            path for path in old_state.folders if path not in removed_dirs
        ] + self._folders_in(load_dir)
        new_state = replace(
            old_state,
            number=commit_number,
            folders=active_dirs,
            note=note or old_state.note,
        )
        if load_id:
            new_state.last_loads = old_state.last_loads | {load_id.feed: load_id.number}
            new_state.counters = old_state.counters | {load_id.feed: load_id.counter}
        self._commits.create_text(
            _commit_file_name(commit_number),
            json.dumps(asdict(new_state)),
            draft_name=f"{load_dir}.draft",
        )
        self._state = new_state

    def _last_commit_number(self) -> int:
        """Binary search the consecutive commit numbers for the latest, avoiding a file listing."""
        low, high = 0, 1
        while self._commits.holds(_commit_file_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._commits.holds(_commit_file_name(mid)):
                low = mid
            else:
                high = mid
        return low


def _commit_file_name(commit_number: int) -> str:
    return f"{commit_number:010d}.json"
