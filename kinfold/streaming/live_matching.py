"""Stream-static and stream-stream record matching."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.functions.sql import comma_join
from kinfold.model import typed_schema
from kinfold.operators import matching
from kinfold.operators.frames import create_local_df, union_feeds, union_all
from kinfold.operators.match_counts import MatchIndex
from kinfold.operators.skew import lookup_join
from kinfold.rules import EMAIL_RULE
from kinfold.sources import files
from kinfold.sources.dataset import staged_feed
from kinfold.sources.scratch import materialize, output_folder
from kinfold.sources.versioned import VersionedTable
from kinfold.streaming.runner import staged_stream, start

ROUTED_SCHEMA = "rapid_id BIGINT, status STRING, match_count BIGINT, crm_id BIGINT"

LINK_KEY = ("acme_id", "crm_id")
LINK_FIELDS = ("name", "email_address", "phone_number", "company_name")
LINK_SCHEMA = (
    f"acme_id BIGINT, crm_id BIGINT, {typed_schema([*LINK_FIELDS, 'updated_at'])}"
)


def route_sightings(rapid: DataFrame, crm: MatchIndex) -> DataFrame:
    """Return each sighting's ``status``, crm match count and latest matching crm record ID."""
    return crm.best_matches(rapid).selectExpr(
        "record_id AS rapid_id",
        """CASE WHEN NOT has_block THEN 'no_email'
                WHEN match_count = 0 THEN 'new'
                WHEN match_count = 1 THEN 'known'
                ELSE 'ambiguous'
           END AS status""",
        "match_count",
        "match_id AS crm_id",
    )


def stream_match_crm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Match streaming sightings against the static crm table, routing unmatched ones as new leads.

    Each micro-batch is written to ``routed/sightings/status=<status>/batch=<n>``. A replayed batch
    overwrites its own partitions, so every sighting appears exactly once.
    """
    job_dir = f"{output_folder(spark, out_dir)}/routed"
    output_path = f"{job_dir}/sightings"
    crm = MatchIndex(staged_feed(spark, data_dir, "crm"), EMAIL_RULE)

    def route_batch(batch: DataFrame, number: int) -> None:
        routed = route_sightings(batch, crm).selectExpr("*", f"{number} AS batch")
        writer = routed.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(output_path, "overwrite", ["status", "batch"])

    sightings = staged_stream(spark, data_dir, "rapid").selectExpr(
        "record_id", *EMAIL_RULE.columns
    )
    start(
        sightings, route_batch, f"{job_dir}/progress", poll_seconds
    ).awaitTermination()
    empty_df = create_local_df(spark, [], ROUTED_SCHEMA)
    if not files.exists(spark, output_path):
        return empty_df
    return (
        spark.read.schema(ROUTED_SCHEMA)
        .parquet(output_path)
        .selectExpr(*empty_df.columns)
    )


def link_changes(arrived: DataFrame, earlier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the link rows to upsert and the keys of previously unmatched rows to delete.

    Both inputs contain acme and crm records, distinguished by ``feed``. Only pairs that include
    at least one new record are generated.
    """
    emails = arrived.select("email_address").distinct()
    candidates = lookup_join(earlier, emails, ["email_address"], "left_semi")
    records = union_all(
        [
            arrived.selectExpr("*", "TRUE AS is_new"),
            candidates.selectExpr("*", "FALSE AS is_new"),
        ]
    )
    records = materialize(records, "arrivals")
    acme = records.filter("feed = 'acme'")
    crm = records.filter("feed = 'crm'")
    skewed_blocks = matching.find_skewed_blocks([acme, crm], EMAIL_RULE)
    pairs = union_all(
        matching.match_pairs(left, right, EMAIL_RULE, skewed_blocks)
        for left, right in (
            (acme.filter("is_new"), crm),
            (acme.filter("NOT is_new"), crm.filter("is_new")),
        )
    ).selectExpr(
        "left_record_id AS acme_id",
        "right_record_id AS crm_id",
        *(f"coalesce(left_{field}, right_{field}) AS {field}" for field in LINK_FIELDS),
        "greatest(left_updated_at, right_updated_at) AS updated_at",
    )
    pairs = materialize(pairs, "new-links")

    singleton_keys_expr = (
        f"stack(2, acme_id, NULL, NULL, crm_id) AS ({comma_join(LINK_KEY)})"
    )
    matched_keys = pairs.selectExpr(singleton_keys_expr).distinct()
    singletons = records.filter("is_new").selectExpr(
        *(
            f"IF(feed = '{feed}', record_id, NULL) AS {feed}_id"
            for feed in ("acme", "crm")
        ),
        *LINK_FIELDS,
        "updated_at",
    )
    return (
        pairs.union(
            lookup_join(singletons, matched_keys, LINK_KEY, "left_anti", null_safe=True)
        ),
        matched_keys,
    )


def _store_batch_and_read_history(
    arrived: DataFrame, path: str, number: int, parts: int
) -> DataFrame:
    """Write a batch's records that have an email and return prior records in the same buckets."""
    bucketed = arrived.filter("email_address IS NOT NULL").selectExpr(
        "*", f"pmod(xxhash64(email_address), {parts}) AS part", f"{number} AS batch"
    )
    writer = bucketed.hint("rebalance", "part").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, "overwrite", ["part", "batch"])
    bucket_paths = (
        f"{path}/part={row.part}"
        for row in bucketed.select("part").distinct().collect()
    )
    reader = arrived.sparkSession.read.schema(bucketed.schema).option("basePath", path)
    return (
        reader.parquet(*bucket_paths)
        .filter(f"batch < {number}")
        .select(*arrived.columns)
    )


def stream_link_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
    parts: int = 64,
) -> DataFrame:
    """Maintain ``links`` from the crm and acme streams, retracting unmatched rows once they match.

    Matching records may arrive arbitrarily far apart, which rules out a watermarked stream-stream
    join. Records are instead stored in ``links/records``, hash-partitioned by email into ``parts``
    buckets. The first run fixes the bucket count. Each micro-batch is matched against prior
    records from the affected buckets only.
    """
    job_dir = f"{output_folder(spark, out_dir)}/links"
    table = VersionedTable(spark, f"{job_dir}/table", LINK_KEY)
    parts = table.notes().get("parts", parts)
    combined = union_feeds(
        {feed: staged_stream(spark, data_dir, feed) for feed in ("acme", "crm")}
    )
    records = combined.selectExpr(
        "feed", "record_id", *LINK_FIELDS, "company_domain", "updated_at"
    )

    def link_batch(batch: DataFrame, number: int) -> None:
        new_records = materialize(batch, "arrived")
        history = _store_batch_and_read_history(
            new_records, f"{job_dir}/records", number, parts
        )
        table.upsert(*link_changes(new_records, history), parts=parts)

    start(records, link_batch, f"{job_dir}/progress", poll_seconds).awaitTermination()
    return table.read_or_empty(LINK_SCHEMA)
