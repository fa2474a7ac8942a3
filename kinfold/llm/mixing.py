"""Mix data sources according to target weights using only Spark SQL.

Each source is allocated a word budget, filled first with complete epochs and then by weighted
sampling without replacement: every document draws an exponential key scaled by its quality, and
the smallest keys are selected until the budget is met (Efraimidis and Spirakis,
"Weighted random sampling with a reservoir", 2006).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    octet_length,
    regexp_count,
    try_divide,
    when,
)

from kinfold.llm.corpus import CHECKSUM_EXPR, replicate_documents
from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.operators.numbering import assign_ids
from kinfold.operators.skew import lookup_join, shuffle_partitions
from kinfold.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS_PATTERN = r"[!#$%&*+<=>@\\^_|~]+"
_MIN_QUALITY = 1e-9


def prose_quality(text: str = "text") -> Column:
    """Return a quality weight: 1 for plain prose, 0.5 at one run of symbols per 100 bytes."""
    symbol_runs = regexp_count(text, lit(_SYMBOLS_PATTERN))
    return 1 / (1 + 100 * symbol_runs / greatest(octet_length(text), lit(1)))


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float]
) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    sources = with_columns(
        documents.select("source").distinct(), unnamed="source IS NULL"
    )
    numbered = assign_ids(sources, ["unnamed", "source"], "number")
    weight = lit([float(weight) for weight in cycle])[
        (col("number") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def _allocate_source_budgets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's ``max_epochs``."""
    source_sizes = aggregate_by(doc_sizes, ["source"], source_size="sum(size)")
    weights = aggregate_by(
        weights, ["source"], weight="max(nanvl(CAST(weight AS DOUBLE), 0))"
    )
    sources = lookup_join(source_sizes, weights, ["source"], null_safe=True)
    sources = materialize(
        with_columns(sources, weight="greatest(weight, 0)"), "sources"
    )
    limit = col("source_size") * float(max_epochs)
    weight = col("weight")

    # The rate (words per unit weight) only increases, and converges once no new source is capped.
    rate = 0.0
    while True:
        is_capped = (weight > 0) & (weight * rate >= limit)
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, limit).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            target = least(weight * rate, limit)
            return sources.select("source", "source_size", target.alias("target"))
        rate = next_rate


def _add_cumulative_words(doc_sizes: DataFrame) -> DataFrame:
    """Add ``before``, the total word count of same-source documents with smaller keys.

    Rows are range-partitioned by source and key, so a large source spans many partitions. Each
    partition's running sum is then offset by the source's totals in earlier partitions.
    """
    sort_keys = ("key", "doc_id", "checksum")
    partitioned = doc_sizes.repartitionByRange(
        shuffle_partitions(doc_sizes), "source", *sort_keys
    )
    partitioned = materialize(
        with_columns(partitioned, part="spark_partition_id()"), "keyed"
    )
    partition_totals = aggregate_by(partitioned, ["source", "part"], words="sum(size)")
    partition_totals = with_columns(
        partition_totals,
        earlier="sum(words) OVER (PARTITION BY source ORDER BY part) - words",
    )
    running_sum = f"sum(size) OVER (PARTITION BY source, part ORDER BY {', '.join(sort_keys)}) - size"
    with_offsets = lookup_join(
        with_columns(partitioned, running=running_sum),
        partition_totals,
        ["source", "part"],
        null_safe=True,
    )
    return with_columns(with_offsets, before="earlier + running")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each whole document to include in the mix.

    ``weights`` has a ``weight`` per ``source``. A total of ``budget`` times the corpus word count
    is allocated by weight, with each source capped at ``max_epochs`` times its own word count. A
    source's sampled word count is within half a document of its target. ``quality`` is the
    sampling weight within a source, uniform by default; documents with null or non-positive
    quality are sampled last. The result depends only on the input rows and the seed.

    Returns ``doc_id``, the text's ``checksum``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``copies`` and the sampled word count ``taken``. Null is treated as a regular
    source. Sources without a positive weight are not sampled, and the largest weight is used if a
    source has several. Null and empty texts have zero words and zero copies. Rows are
    deduplicated by id, source and text.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    quality = lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
    doc_stats = documents.select(
        col("doc_id").cast("bigint"),
        expr(CHECKSUM_EXPR).alias("checksum"),
        "source",
        coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size"),
        greatest(quality, lit(_MIN_QUALITY)).alias("quality"),
    )
    uniform = (
        f"(shiftrightunsigned(xxhash64({seed}, doc_id, checksum), 12) + 0.5D) / {2**52}"
    )
    dedup_keys = ["doc_id", "checksum", "source", "size"]
    keyed = aggregate_by(doc_stats, dedup_keys, key=f"-ln({uniform}) / max(quality)")
    doc_sizes = materialize(keyed, "sized")

    targets = _allocate_source_budgets(doc_sizes, weights, budget, max_epochs)
    targets = with_columns(targets, epochs="floor(try_divide(target, source_size))")
    with_targets = lookup_join(
        _add_cumulative_words(doc_sizes), targets, ["source"], null_safe=True
    )
    is_sampled = "before + size / 2 < target - epochs * source_size"
    plan = with_columns(
        with_targets, copies=f"IF(size = 0, 0, epochs + IF({is_sampled}, 1, 0))"
    )
    sampled_words = "copies * size AS taken"
    return plan.selectExpr(
        *dedup_keys, "source_size", "target", "copies", sampled_words
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document row, unchanged, as many times as ``plan_mix`` specified."""
    return replicate_documents(documents, plan, by=["source"])
