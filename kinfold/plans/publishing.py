"""Jobs that publish validated results under stable names for downstream consumers."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.sql import comma_join
from kinfold.model import (
    CONTACT_COLUMNS,
    DATE_COLUMNS,
    FEED_COLUMNS,
    IDENTITY_COLUMNS,
    VISITOR_KEY,
    typed_schema,
)
from kinfold.operators.frames import with_columns, create_local_df, union_all
from kinfold.operators.matching import match_condition
from kinfold.plans.history import FIRST_LOAD_DAY
from kinfold.plans.resolve import resolve_feeds
from kinfold.plans.staging import MalformedCellsError, load_all_staging, staging_path
from kinfold.rules import EMAIL_RULE, LITERAL, SOURCE_PRIORITY
from kinfold.sources.dataset import read_table
from kinfold.sources.deliveries import newest_versions, raw_versions, staged_as_of
from kinfold.sources.scratch import materialize, new_folder, output_folder
from kinfold.sources.tables import register_table
from kinfold.sources.versioned import VersionedTable

RUN_DAYS = (date(2025, 1, 10), date(2025, 1, 14), date(2025, 1, 26), date(2025, 1, 31))
CATALOG_TABLES = {
    "crm": "crm_contacts",
    "acme": "acme_contacts",
    "rapid": "rapid_data_contacts",
}

_PUBLISHED_STATE_SCHEMA = (
    "run_day DATE, bad_rows BIGINT, published_day DATE, contact_id BIGINT, "
    f"{typed_schema(CONTACT_COLUMNS)}"
)


def publish_validated_contacts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: Sequence[date] = RUN_DAYS,
) -> DataFrame:
    """Run the pipeline in strict mode on each day's feeds, publishing only valid deliveries.

    A successful run overwrites the staging tables, the CSV in ``contacts`` and the ``validated``
    table. A run that encounters a malformed date or number logs one example and changes nothing.
    Returns a snapshot of the published contacts after each run.
    """
    out_dir = output_folder(spark, out_dir)
    published_table = VersionedTable(spark, f"{out_dir}/validated")
    versions = read_table(spark, data_dir, "feed_versions")
    snapshots = [create_local_df(spark, [], _PUBLISHED_STATE_SCHEMA)]
    for day in days:
        raw_feeds = raw_versions(spark, data_dir, newest_versions(versions, day))
        bad_row_count = 0
        try:
            contacts = resolve_feeds(spark, raw_feeds, out_dir, LITERAL, strict=True)
            published_table.replace(contacts, day=str(day))
        except MalformedCellsError as error:
            logging.getLogger("kinfold").warning(
                "the run of %s stopped: %s", day, error
            )
            bad_row_count = error.bad_rows
        if published_table.exists():
            snapshot = with_columns(
                materialize(published_table.read(), "standing"),
                run_day=f"DATE '{day}'",
                bad_rows=f"{bad_row_count}L",
                published_day=f"DATE '{published_table.notes()['day']}'",
            )
            snapshots.append(snapshot)
    return union_all(snapshots)


def _feed_specific_columns(feed: str) -> list[str]:
    return [
        column
        for column in FEED_COLUMNS[feed]
        if column not in IDENTITY_COLUMNS + DATE_COLUMNS
    ]


def _alias_date_columns(relation: str, feed: str) -> str:
    """Build a subquery that aliases the date columns with the feed name as a prefix."""
    date_aliases = f"created_at AS {feed}_created, updated_at AS {feed}_updated"
    return f"(SELECT * EXCEPT ({comma_join(DATE_COLUMNS)}), {date_aliases} FROM {relation})"


def _link_query(primary: str, secondary: str) -> str:
    """Build a full outer join on the email rule that coalesces the identity columns."""
    # Rows with a null email never match. Salt the join key so they do not all land in one task.
    salt_expr = "IF(email_address IS NULL, xxhash64(*), 0) AS scatter"
    merged_columns = comma_join(
        f"coalesce(a.{column}, b.{column}) AS {column}" for column in IDENTITY_COLUMNS
    )
    passthrough_columns = comma_join(
        f"{side}.* EXCEPT ({comma_join(IDENTITY_COLUMNS)}, scatter)" for side in "ab"
    )
    return f"""
        SELECT {merged_columns}, {passthrough_columns}
        FROM (SELECT *, {salt_expr} FROM {primary}) a FULL JOIN (SELECT *, {salt_expr} FROM {secondary}) b
            ON a.scatter = b.scatter AND {match_condition(EMAIL_RULE, "a.", "b.")}"""


def linking_views(namespace: str) -> dict[str, str]:
    """Return the SQL for the four views that combine the staging tables, in dependency order."""
    acme, rapid, crm = (
        f"{namespace}.{CATALOG_TABLES[feed]}" for feed in SOURCE_PRIORITY
    )
    visitor_key = comma_join(VISITOR_KEY)
    rapid_columns = comma_join([*IDENTITY_COLUMNS, *_feed_specific_columns("rapid")])
    contact_columns = comma_join(
        column for column in CONTACT_COLUMNS if column not in DATE_COLUMNS
    )
    return {
        "rd_duplicates_removed": f"""
            SELECT {rapid_columns}, first_created AS created_at, updated_at
            FROM {rapid} JOIN (
                SELECT {visitor_key}, min(created_at) AS first_created, max(updated_at) AS updated_at
                FROM {rapid} GROUP BY {visitor_key}
            ) USING ({visitor_key}, updated_at)""",
        "rdc_combined": _link_query(
            _alias_date_columns(f"{namespace}.rd_duplicates_removed", "rapid"),
            _alias_date_columns(crm, "crm"),
        ),
        "total_combined_dates": _link_query(
            _alias_date_columns(acme, "acme"), f"{namespace}.rdc_combined"
        ),
        "total_combined": f"""
            SELECT {contact_columns},
                least(acme_created, rapid_created, crm_created) AS created_at,
                greatest(acme_updated, rapid_updated, crm_updated) AS updated_at
            FROM {namespace}.total_combined_dates""",
    }


def load_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    namespace: str,
    day: date | None = None,
) -> None:
    """Overwrite the three catalog tables with the feeds as of ``day``, or the latest by default."""
    staging_tables = load_all_staging(
        spark, staged_as_of(spark, data_dir, day), out_dir
    )
    for feed, table_name in CATALOG_TABLES.items():
        path = staging_path(out_dir, feed)
        register_table(
            spark, f"{namespace}.{table_name}", path, staging_tables[feed].schema
        )


def publish_contact_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str = "kinfold",
    first_load: date = FIRST_LOAD_DAY,
) -> DataFrame:
    """Register the staging tables and linking views in the catalog for other sessions to query.

    Loads the tables as of ``first_load``, creates the views, then reloads the tables with the
    latest feeds. Returns a snapshot of ``total_combined`` read from a new session after each
    load, with ``state`` set to ``old`` or ``new``.
    """
    out_dir = output_folder(spark, out_dir)
    snapshots_path = new_folder(spark, "readings")

    def snapshot_from_new_session(state: str) -> None:
        combined = spark.newSession().table(f"{namespace}.total_combined")
        combined.selectExpr(f"'{state}' AS state", "*").write.parquet(
            snapshots_path, "append"
        )

    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    load_catalog_tables(spark, data_dir, out_dir, namespace, first_load)
    for view_name, query in linking_views(namespace).items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{view_name} AS {query}")
    snapshot_from_new_session("old")
    load_catalog_tables(spark, data_dir, out_dir, namespace)
    snapshot_from_new_session("new")
    return spark.read.schema(f"state STRING, {typed_schema(CONTACT_COLUMNS)}").parquet(
        snapshots_path
    )
