"""A single-writer commit log stored as sequentially numbered JSON files."""

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from kinfold.sources import files


class CommitLog:
    """An append-only log of states stored in a folder. Each commit is atomic."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def latest(self) -> dict[str, Any] | None:
        """Return the latest committed state, or ``None`` if the log is empty."""
        version = self._last_number()
        return (
            json.loads(files.read_text(self._spark, self._path(version)))
            if version
            else None
        )

    def append(self, state: dict[str, Any]) -> None:
        """Commit ``state`` as the next version."""
        files.create_text(
            self._spark, self._path(self._last_number() + 1), json.dumps(state)
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version}.json"

    def _last_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty.

        Versions are contiguous from 1, so a binary search avoids listing the folder.
        """

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
