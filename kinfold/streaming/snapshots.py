"""Streaming ingestion of full feed snapshots, republishing contacts when a feed changes.

A delivery consists of a version's rows in the feed's directory, followed by a notification in the
versions directory. Rows are cleaned and stored as they arrive. A feed's staging table is the stored
rows of its current version, so switching versions takes one small atomic commit and never exposes
a partial snapshot.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinfold.functions.sql import literal
from kinfold.model import (
    ALL_FEED_COLUMNS,
    CONTACT_COLUMNS,
    FEED_COLUMNS,
    FEEDS,
    Feeds,
    typed_schema,
)
from kinfold.operators.cleaning import stage
from kinfold.operators.frames import (
    with_columns,
    create_local_df,
    union_feeds,
    aggregate_by,
    union_all,
)
from kinfold.plans.resolve import publish_contacts
from kinfold.rules import LITERAL, Preset
from kinfold.sources import files
from kinfold.sources.commits import CommitLog
from kinfold.sources.dataset import table_path
from kinfold.sources.deliveries import newest_versions
from kinfold.sources.scratch import output_folder, temporary
from kinfold.sources.versioned import VersionedTable
from kinfold.streaming.runner import POLL_SECONDS, read_stream, start

_NOTICES = "notices"
_LANDED_SCHEMA = (
    f"feed STRING, version_id BIGINT, modified_at TIMESTAMP_NTZ, {typed_schema(ALL_FEED_COLUMNS)}, "
    "batch BIGINT, source STRING"
)


@dataclass(frozen=True)
class DeliveryFolders:
    """Input directories for version notifications and for each feed's snapshots."""

    versions: str
    snapshots: Mapping[str, str]
    files_per_batch: int | None = None

    @classmethod
    def under(cls, data_dir: str) -> "DeliveryFolders":
        """Locate the ``feed_versions`` and ``<feed>_snapshots`` tables under ``data_dir``."""
        snapshots = {feed: table_path(data_dir, f"{feed}_snapshots") for feed in FEEDS}
        return cls(table_path(data_dir, "feed_versions"), snapshots)

    def stream(self, spark: SparkSession, preset: Preset) -> DataFrame:
        """Union version notifications and staged rows into one stream, tagged by ``source``."""
        streams = {
            _NOTICES: read_stream(
                spark, self.versions, "feed_versions", self.files_per_batch
            )
        }
        for feed, path in self.snapshots.items():
            raw_df = read_stream(spark, path, f"{feed}_snapshots", self.files_per_batch)
            streams[feed] = stage(raw_df, feed, preset)
        return union_all(
            with_columns(df, source=literal(name)) for name, df in streams.items()
        )

    def delivered(self, spark: SparkSession, feed: str) -> DataFrame:
        """Return the ``version_id`` of every row in a feed's directory, whether ingested or not."""
        schema = "version_id BIGINT"
        if not files.exists(spark, self.snapshots[feed]):
            return create_local_df(spark, [], schema)
        return spark.read.schema(schema).parquet(self.snapshots[feed])


class StagingArea:
    """The three per-feed staging tables populated by the snapshot stream."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark = spark
        self._landed = f"{out_dir}/live_staging/landed"
        self._commits = CommitLog(spark, f"{out_dir}/live_staging/commits")

    def state(self) -> dict[str, dict[str, int]]:
        """Return each loaded feed's ``version_id``, ``rows`` and the ``batch`` that completed it."""
        return self._commits.latest() or {}

    def tables(self) -> Feeds:
        """Return each feed's current snapshot as ``version_id`` plus its typed columns."""
        state = self.state()
        landed = (
            self._read() if state else create_local_df(self.spark, [], _LANDED_SCHEMA)
        )
        version_filter = "version_id = {version_id} AND batch <= {batch}"
        return {
            feed: landed.filter(f"source = {literal(feed)}")
            .filter(version_filter.format(**state[feed]) if feed in state else "FALSE")
            .selectExpr("version_id", *columns)
            for feed, columns in FEED_COLUMNS.items()
        }

    def load(self, batch: DataFrame, number: int, folders: DeliveryFolders) -> None:
        """Write a micro-batch and commit each feed's latest version if it is fully ingested."""
        batch_dir = f"{self._landed}/batch={number}"
        if not files.exists(self.spark, f"{batch_dir}/_SUCCESS"):
            batch.write.parquet(batch_dir, "overwrite", ["source"])

        old_state = self.state()
        new_state = dict(old_state)
        for feed, (version_id, row_count) in self._complete_versions(folders).items():
            current = old_state.get(feed, {})
            if (current.get("version_id"), current.get("rows")) != (
                version_id,
                row_count,
            ):
                new_state[feed] = {
                    "version_id": version_id,
                    "rows": row_count,
                    "batch": number,
                }
        if new_state != old_state:
            self._commits.append(new_state)

    def _read(self) -> DataFrame:
        return self.spark.read.schema(_LANDED_SCHEMA).parquet(self._landed)

    def _complete_versions(
        self, folders: DeliveryFolders
    ) -> dict[str, tuple[int, int]]:
        """Return each feed's latest announced version ID and row count, if fully ingested."""
        landed = self._read()
        latest_ids = newest_versions(landed.filter(f"source = {literal(_NOTICES)}"))
        if not latest_ids:
            return {}
        rows_by_feed = {}
        for feed, version_id in latest_ids.items():
            stored = landed.filter(f"source = {literal(feed)}").selectExpr(
                "version_id", "batch"
            )
            combined = union_all([stored, folders.delivered(self.spark, feed)])
            rows_by_feed[feed] = combined.filter(f"version_id = {version_id}")
        counts = aggregate_by(
            union_feeds(rows_by_feed),
            ["feed"],
            stored="count(batch)",
            delivered="count_if(batch IS NULL)",
        )
        counts_by_feed = dict.fromkeys(latest_ids, (0, 0)) | {
            feed: pair for feed, *pair in counts.collect()
        }
        return {
            feed: (latest_ids[feed], stored_count)
            for feed, (stored_count, delivered_count) in counts_by_feed.items()
            if stored_count >= delivered_count
        }


def start_ingest(
    spark: SparkSession,
    folders: DeliveryFolders,
    out_dir: str,
    progress_dir: str,
    preset: Preset = LITERAL,
    poll_seconds: int | None = POLL_SECONDS,
    after_batch: Callable[[StagingArea], None] | None = None,
) -> StreamingQuery:
    """Stream each feed's latest complete version into the ``StagingArea`` in ``out_dir``."""
    staging = StagingArea(spark, out_dir)

    def load_batch(batch: DataFrame, number: int) -> None:
        staging.load(batch, number, folders)
        if after_batch:
            after_batch(staging)

    return start(folders.stream(spark, preset), load_batch, progress_dir, poll_seconds)


def published_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Return the table of typed contacts last published by ``start_refresh``."""
    return VersionedTable(spark, f"{out_dir}/published")


def start_refresh(
    spark: SparkSession,
    folders: DeliveryFolders,
    out_dir: str,
    progress_dir: str,
    preset: Preset = LITERAL,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Ingest snapshots and rewrite the CSV in ``<out_dir>/contacts`` when staging changes.

    The staging state is committed with the result after the CSV is written, so an interrupted
    rebuild is retried and a completed one is skipped.
    """
    published = published_table(spark, out_dir)

    def rebuild(staging: StagingArea) -> None:
        state = staging.state()
        if state != published.notes().get("staging", {}):
            contacts = publish_contacts(staging.tables(), f"{out_dir}/contacts", preset)
            published.replace(contacts, staging=state)

    # An ingest-only run may have updated staging since the last publish.
    with temporary(spark):
        rebuild(StagingArea(spark, out_dir))
    return start_ingest(
        spark, folders, out_dir, progress_dir, preset, poll_seconds, rebuild
    )


def ingest_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Load each feed's latest snapshot into its staging table and return the union of all three."""
    out_dir = output_folder(spark, out_dir)
    folders = DeliveryFolders.under(data_dir)
    checkpoint_dir = f"{out_dir}/live_staging/progress"
    start_ingest(
        spark, folders, out_dir, checkpoint_dir, poll_seconds=poll_seconds
    ).awaitTermination()
    return union_feeds(StagingArea(spark, out_dir).tables())


def refresh_on_change(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    preset: Preset = LITERAL,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Rebuild and republish the merged contacts whenever any feed delivers a new version."""
    out_dir = output_folder(spark, out_dir)
    folders = DeliveryFolders.under(data_dir)
    checkpoint_dir = f"{out_dir}/live_staging/progress"
    start_refresh(
        spark, folders, out_dir, checkpoint_dir, preset, poll_seconds
    ).awaitTermination()
    schema = f"contact_id BIGINT, {typed_schema(CONTACT_COLUMNS)}"
    return published_table(spark, out_dir).read_or_empty(schema)
