"""A versioned Parquet table with atomic commits."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kinfold.functions.sql import comma_join
from kinfold.operators.frames import (
    with_columns,
    create_local_df,
    aggregate_by,
    union_all,
)
from kinfold.operators.skew import lookup_join
from kinfold.sources import files
from kinfold.sources.commits import CommitLog

# Patches are compacted once their count exceeds this limit, to keep reads cheap.
MAX_PATCHES = 16
# The base is rewritten only when the merged patch exceeds this fraction of its row count.
COMPACTION_RATIO = 0.2


@dataclass(frozen=True)
class Commit:
    """A table version: its base directory, patches, schema and writer metadata (``notes``)."""

    base: str
    patches: list[str]
    schema: dict[str, Any]
    notes: dict[str, Any]

    @property
    def folders(self) -> set[str]:
        """All data directories referenced by this commit."""
        return {self.base, *self.patches}


class VersionedTable:
    """A single-writer, merge-on-read table supporting ``replace`` and keyed ``upsert``.

    Each change is written to a new directory and becomes visible once a commit file references it.
    An upsert writes only the changed rows. Superseded directories are deleted if this instance
    wrote them; those from earlier runs are left to the storage retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = tuple(keys)
        self._log = CommitLog(spark, f"{path}/commits")
        self._written: set[str] = set()

    def head(self) -> Commit | None:
        """Return the latest commit, or ``None`` if the table has never been written."""
        state = self._log.latest()
        return Commit(**state) if state else None

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.head() is not None

    def notes(self) -> dict[str, Any]:
        """Return the writer metadata stored with the latest commit."""
        head = self.head()
        return head.notes if head else {}

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        head = self.head()
        if head is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        base = self._base(head)
        if not head.patches:
            return base
        changes = self._changes(head)
        unchanged = lookup_join(
            base, changes.select(*self.keys), self.keys, "left_anti", null_safe=True
        )
        return unchanged.union(changes.filter("NOT _deleted").drop("_deleted"))

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if there are no commits."""
        return self.read() if self.exists() else create_local_df(self.spark, [], schema)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(
            self.head(), Commit(self._write(rows), [], rows.schema.jsonValue(), notes)
        )

    def upsert(
        self, rows: DataFrame, deleted: DataFrame | None = None, **notes: Any
    ) -> None:
        """Insert or update ``rows`` by key and delete the keys in ``deleted``.

        Keys must be unique across both inputs. The operation is idempotent.
        """
        head = self.head()
        if head is None:
            self.replace(rows, **notes)
            return
        changes = [with_columns(rows, _deleted="FALSE")]
        if deleted is not None:
            changes.append(deleted.selectExpr(*self.keys, "TRUE AS _deleted"))
        patches = [*head.patches, self._write(union_all(changes))]
        commit = Commit(head.base, patches, head.schema, {**head.notes, **notes})
        self._commit(head, commit)
        if len(patches) > MAX_PATCHES:
            self._compact(commit)

    def _base(self, commit: Commit) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit.schema))
        return reader.parquet(f"{self.path}/{commit.base}")

    def _changes(self, commit: Commit) -> DataFrame:
        """Return the latest row for each patched key, with its ``_deleted`` tombstone flag."""
        schema = StructType.fromJson(commit.schema).add("_deleted", "boolean")
        reader = self.spark.read.schema(schema)
        changes = union_all(
            with_columns(
                reader.parquet(f"{self.path}/{patch}"), _patch=str(patch_index)
            )
            for patch_index, patch in enumerate(commit.patches)
        )
        latest = aggregate_by(
            changes,
            self.keys,
            _row=f"max_by(struct({comma_join(schema.names)}), _patch)",
        )
        return latest.select("_row.*")

    def _compact(self, head: Commit) -> None:
        changes = self._changes(head)
        if changes.count() > COMPACTION_RATIO * self._base(head).count():
            self.replace(self.read(), **head.notes)
        else:
            self._commit(
                head, Commit(head.base, [self._write(changes)], head.schema, head.notes)
            )

    def _write(self, rows: DataFrame) -> str:
        folder = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        self._written.add(folder)
        return folder

    def _commit(self, previous: Commit | None, commit: Commit) -> None:
        self._log.append(asdict(commit))
        # Retain the previous version for readers that are still scanning it.
        for folder in self._written - commit.folders - (previous or commit).folders:
            files.remove_folder(self.spark, f"{self.path}/{folder}")
            self._written.remove(folder)
