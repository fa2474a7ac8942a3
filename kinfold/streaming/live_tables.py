"""Tables maintained by order-independent streaming aggregations.

Every aggregate is a minimum, maximum or count, so late data and micro-batch boundaries do not
affect the result, and hot keys are partially aggregated within each task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.cells import is_known
from kinfold.functions.sql import comma_join, present
from kinfold.functions.topics import parse_topics
from kinfold.model import COMPANY_ATTRIBUTE_COLUMNS, FEED_COLUMNS, VISITOR_KEY
from kinfold.operators.dedup import has_known_key
from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.sources.scratch import output_folder
from kinfold.sources.versioned import VersionedTable
from kinfold.streaming.runner import staged_stream, start

# Number of salt buckets used to spread a sighting's duplicates before the final deduplication.
COPY_BUCKETS = 256


def newest_sightings(rapid: DataFrame) -> DataFrame:
    """Return the latest sighting and overall aggregates per visitor with a name and IP address."""
    sighting_columns = ("record_id", "email_address", "phone_number", "company_name")
    visitors = aggregate_by(
        rapid.filter(has_known_key(VISITOR_KEY)),
        VISITOR_KEY,
        newest=f"max(struct(updated_at, {comma_join(sighting_columns)}))",
        created_at="min(created_at)",
        sightings="count(*)",
        do_not_call="bool_or(do_not_call IS TRUE)",
    )
    return visitors.selectExpr(
        *VISITOR_KEY,
        *(f"newest.{column}" for column in sighting_columns),
        "created_at",
        "newest.updated_at",
        "sightings",
        "do_not_call",
    )


def company_profiles(acme: DataFrame) -> DataFrame:
    """Return the latest known value of each company attribute, grouped by company name."""
    latest_value_exprs = {
        column: f"max_by({column}, IF({is_known(column)}, struct(updated_at, record_id), NULL))"
        for column in COMPANY_ATTRIBUTE_COLUMNS
    }
    return aggregate_by(
        acme.filter(present("company_name")),
        ["company_name"],
        **latest_value_exprs,
        contact_rows="count(*)",
        last_updated="max(updated_at)",
    )


def weekly_intent(rapid: DataFrame) -> DataFrame:
    """Count distinct sightings per company domain, week and topic.

    Sightings are deduplicated on a SHA-256 digest of their column values.
    """
    sightings = rapid.filter(
        present("company_domain", "updated_at", "intent_signals")
    ).selectExpr(
        "company_domain",
        "date_sub(updated_at, weekday(updated_at)) AS week_start",
        "intent_signals",
        f"unhex(sha2(to_json(struct({comma_join(FEED_COLUMNS['rapid'])})), 256)) AS digest",
        f"pmod(xxhash64(record_id), {COPY_BUCKETS}) AS stripe",
    )
    deduplicated = sightings.dropDuplicates(["digest", "stripe"]).dropDuplicates(
        ["digest"]
    )
    mentions = with_columns(
        deduplicated, topic=f"explode({parse_topics('intent_signals')})"
    )
    return aggregate_by(
        mentions, ["company_domain", "week_start", "topic"], sightings="count(*)"
    )


def upsert_stream(
    updates: DataFrame, keys: Sequence[str], job_dir: str, poll_seconds: int | None
) -> DataFrame:
    """Upsert each micro-batch into ``<job_dir>/table`` and return the table when the query ends."""
    table = VersionedTable(updates.sparkSession, f"{job_dir}/table", keys)
    query = start(
        updates,
        lambda batch, _: table.upsert(batch),
        f"{job_dir}/progress",
        poll_seconds,
    )
    query.awaitTermination()
    return table.read_or_empty(updates.schema)


def stream_keep_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert each visitor's latest sighting from the rapid stream into ``visitors``."""
    updates = newest_sightings(staged_stream(spark, data_dir, "rapid"))
    job_dir = f"{output_folder(spark, out_dir)}/visitors"
    return upsert_stream(updates, VISITOR_KEY, job_dir, poll_seconds)


def stream_company_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert the latest known company attributes from the acme stream into ``companies``."""
    updates = company_profiles(staged_stream(spark, data_dir, "acme"))
    job_dir = f"{output_folder(spark, out_dir)}/companies"
    return upsert_stream(updates, ["company_name"], job_dir, poll_seconds)


def stream_weekly_intent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert weekly topic counts into ``weekly_intent``, ignoring duplicate sightings."""
    updates = weekly_intent(staged_stream(spark, data_dir, "rapid"))
    job_dir = f"{output_folder(spark, out_dir)}/weekly_intent"
    return upsert_stream(
        updates, ["company_domain", "week_start", "topic"], job_dir, poll_seconds
    )
