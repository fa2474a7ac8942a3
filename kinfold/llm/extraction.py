"""Extract the main text of web pages by removing boilerplate repeated across each host.

Pages are parsed into text blocks and grouped by host. The token streams of a host's pages are
concatenated, and a suffix array finds token runs (n-grams) shared by many distinct pages. Blocks
covered by these runs are the site template; the remaining blocks are the article.

Large hosts are split into shards, each with its own suffix array. A run that occurs on ``n`` pages
of a host occurs on at least ``n / shards`` pages of some shard, which emits it as a *candidate*.
Candidates are then counted across the whole host, so the result is independent of the sharding.
That count also removes false positives, so shards need only a compact sketch of each token.

Boilerplate specific to one section of a large host may occur on just one page per shard, so long
runs are counted by hash instead, and the frequent ones are joined back to their pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kinfold.llm.batches import (
    Batches,
    to_binary_array,
    rebatch_by_group,
    rebatch_by_size,
    byte_view,
)
from kinfold.llm.html_blocks import extract_article_blocks
from kinfold.llm.page_runs import Runs, sketch, tokenize
from kinfold.llm.scaling import (
    repartition_and_sort,
    materialize_large,
    materialize_texts,
)
from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.operators.skew import lookup_join

# Hosts that exceed either limit are hash-partitioned into shards of roughly this size.
SHARD_PAGES = 128
SHARD_BYTES = 8 * 2**20

# Smaller shards would emit rarely repeated runs as candidates.
_MIN_SHARD_PAGES = 16
_BATCH_BYTES = 2 * 2**20
_HOST_EXPR = "lower(regexp_extract(url, '^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)', 1))"
_CONTENT_KEY = ("host", "content")


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for classifying repeated text as part of a host's template.

    A *run* is ``run_tokens`` consecutive tokens of a block, or the whole block if it is shorter.
    A run is boilerplate if it occurs on at least ``pages`` distinct pages and a ``share`` fraction
    of the host's pages. Because articles quote each other, ``article_pages`` and ``article_share``
    apply instead inside an element marked as the article. On pages with no marked article,
    ``long_tokens`` consecutive tokens are also boilerplate if they occur on at least
    ``long_pages`` pages, regardless of host size. A block is removed if boilerplate covers a
    ``coverage`` fraction of it.
    """

    run_tokens: int = 6
    pages: int = 2
    share: float = 0.3
    article_pages: int = 5
    article_share: float = 0.8
    coverage: float = 0.7
    long_tokens: int = 10
    long_pages: int = 20

    def __post_init__(self):
        if min(self.run_tokens, self.share, self.article_share, self.coverage) <= 0:
            raise ValueError("run_tokens, both shares and coverage must be positive")
        if self.long_tokens < 1 or self.long_pages < 2:
            raise ValueError("long_tokens must be positive and long_pages at least 2")


def _parse_pages(batches: Batches) -> Batches:
    for batch in batches:
        pages = [
            extract_article_blocks(html.as_py().decode(errors="replace"))
            for html in batch["html"]
        ]
        texts = pa.array(["\n".join(blocks) for blocks, _ in pages], pa.string())
        marked = pa.array([marked for _, marked in pages], pa.bool_())
        parsed = batch.drop_columns("html").append_column("text", texts)
        yield parsed.append_column("marked", marked)


def _sketch_pages(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        tokens, offsets = tokenize(batch["text"])
        sketches = to_binary_array(sketch(tokens), offsets)
        yield batch.drop_columns("text").append_column("sketch", sketches)


def _emit_candidate_runs(batches: Batches, width: int) -> Batches:
    for shard in rebatch_by_group(batches, "shard", 1):
        data, offsets = byte_view(shard["sketch"])
        tokens = data.view(np.uint16)
        hosts = shard["host"]
        min_pages = shard["quorum"][0].as_py()
        runs = Runs.of(tokens, offsets // tokens.itemsize, width)
        groups = runs.suffix_groups(tokens)
        is_frequent = np.bincount(groups)[groups] >= min_pages
        runs, page_counts = runs.take(is_frequent).count_pages(groups[is_frequent])
        runs = runs.take(page_counts >= min_pages)
        yield pa.record_batch(
            {"host": hosts.take(runs.pages), "run": runs.hashes(tokens, hosts)}
        )


def _is_in_host_list(hashes: np.ndarray, host_lists: pa.Array) -> np.ndarray:
    """Return a mask of the run hashes that appear in their host's list.

    Each host has one list and hashes are host-specific, so all lists can be searched together.
    """
    return np.asarray(pc.is_in(hashes, host_lists.flatten()))


def _count_candidate_runs(batches: Batches, width: int) -> Batches:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        (tokens, offsets), hosts = tokenize(batch["text"]), batch["host"]
        runs = Runs.of(tokens, offsets, width)
        runs = runs.take(
            _is_in_host_list(runs.hashes(sketch(tokens), hosts), batch["nominees"])
        )
        runs, page_counts = runs.count_pages(runs.hashes(tokens, hosts))
        yield pa.record_batch(
            {
                "host": hosts.take(runs.pages),
                "run": runs.hashes(tokens, hosts),
                "pages": page_counts,
            }
        )


def _get_full_width_runs(
    tokens: np.ndarray, offsets: np.ndarray, rule: TemplateRule
) -> Runs:
    runs = Runs.of(tokens, offsets, max(rule.long_tokens, rule.run_tokens))
    return runs.take(runs.stops - runs.starts == runs.width)


def _emit_long_run_hashes(batches: Batches, rule: TemplateRule) -> Batches:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        tokens, offsets = tokenize(batch["text"])
        runs = _get_full_width_runs(tokens, offsets, rule)
        hashes = pa.array(runs.hashes(tokens, batch["host"]))
        yield batch.drop_columns("text").take(runs.pages).append_column("run", hashes)


def _extract_articles(
    pages: pa.RecordBatch, marked: bool, rule: TemplateRule
) -> Iterator[str]:
    tokens, offsets = tokenize(pages["text"])

    def filter_runs_in(column: str, runs: Runs) -> Runs:
        return runs.take(
            _is_in_host_list(runs.hashes(tokens, pages["host"]), pages[column])
        )

    boilerplate = filter_runs_in("template", Runs.of(tokens, offsets, rule.run_tokens))
    if not marked:
        boilerplate = boilerplate.union(
            filter_runs_in("repeats", _get_full_width_runs(tokens, offsets, rule))
        )
    keep_mask = iter((~boilerplate.fill_blocks(tokens, rule.coverage)).tolist())
    for text in pages["text"].to_pylist():
        article = "\n".join(compress(text.split("\n"), keep_mask))
        yield text if marked and not article else article


def _strip_templates(batches: Batches, rule: TemplateRule) -> Batches:
    for batch in rebatch_by_size(batches, _BATCH_BYTES):
        needs_stripping = pc.or_(
            batch["template"].is_valid(), batch["repeats"].is_valid()
        )
        yield batch.filter(pc.invert(needs_stripping)).select(
            ["page_id", "url", "text"]
        )
        templated = batch.filter(needs_stripping)
        for marked in (False, True):
            if len(pages := templated.filter(pc.equal(templated["marked"], marked))):
                articles = pa.array(
                    _extract_articles(pages, marked, rule), batch["text"].type
                )
                yield pages.select(["page_id", "url"]).append_column("text", articles)


def _read_pages(pages: DataFrame) -> DataFrame:
    """Materialize each page's parsed blocks as ``text``, with ``host`` and ``content`` hashes."""
    parsed = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "CAST(url AS STRING) AS url",
        "CAST(coalesce(html, '') AS BINARY) AS html",
    ).mapInArrow(
        _parse_pages, "page_id BIGINT, url STRING, text STRING, marked BOOLEAN"
    )
    enriched = with_columns(
        parsed,
        host=f"IF({_HOST_EXPR} <> '', xxhash64({_HOST_EXPR}), NULL)",
        content="xxhash64(text, marked)",
        size="octet_length(text)",
        place="monotonically_increasing_id()",
    )
    return materialize_texts(enriched, "parsed-pages")


def _deduplicate_pages(pages: DataFrame, duplicates: DataFrame) -> DataFrame:
    return lookup_join(pages, duplicates, _CONTENT_KEY).filter(
        "original IS NULL OR original = place"
    )


def _plan_host_shards(pages: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return the hosts with enough pages to have a template, and their number of ``shards``.

    ``article_bar`` is the minimum page count for boilerplate in a marked article, and
    ``plain_bar`` is the minimum for all other pages.
    """
    shards_by_size = f"least(sum(size) / {SHARD_BYTES}, count(*) / {_MIN_SHARD_PAGES})"
    plain_threshold = f"greatest({rule.pages}, ceil({rule.share} * count(*)))"
    article_threshold = (
        f"greatest({rule.article_pages}, ceil({rule.article_share} * count(*)))"
    )
    hosts = aggregate_by(
        pages,
        ["host"],
        host_pages="count(*)",
        shards=f"ceil(greatest(count(*) / {SHARD_PAGES}, {shards_by_size}))",
        plain_bar=f"IF(bool_and(marked), NULL, {plain_threshold})",
        article_bar=f"IF(bool_or(marked), {article_threshold}, NULL)",
    )
    return materialize_large(
        hosts.filter("host_pages >= least(plain_bar, article_bar)"), "hosts"
    )


def _find_candidate_runs(
    sketches: DataFrame, hosts: DataFrame, width: int
) -> DataFrame:
    """Return each host's runs that meet the per-shard page threshold in at least one shard."""
    sharded = lookup_join(sketches, hosts, ["host"], "inner").selectExpr(
        "xxhash64(host, pmod(content, shards)) AS shard",
        "ceil(least(plain_bar, article_bar) / shards) AS quorum",
        "host",
        "sketch",
    )
    emit_candidates = partial(_emit_candidate_runs, width=width)
    candidates = repartition_and_sort(sharded, "shard").mapInArrow(
        emit_candidates, "host BIGINT, run BIGINT"
    )
    return materialize_large(
        aggregate_by(candidates, ["host"], nominees="collect_set(run)"), "nominees"
    )


def _detect_templates(
    pages: DataFrame, duplicates: DataFrame, hosts: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return each host's ``template`` runs, for pages with and without a ``marked`` article.

    Regardless of host size, a template is bounded by the average number of runs per page divided
    by the share threshold.
    """
    distinct_pages = _deduplicate_pages(pages, duplicates)
    sketches = pages.select(*_CONTENT_KEY, "place", "text").mapInArrow(
        _sketch_pages, "host BIGINT, content BIGINT, place BIGINT, sketch BINARY"
    )
    candidates = _find_candidate_runs(
        _deduplicate_pages(sketches, duplicates), hosts, rule.run_tokens
    )

    batch_counts = lookup_join(
        distinct_pages.select("host", "text"), candidates, ["host"], "inner"
    ).mapInArrow(
        partial(_count_candidate_runs, width=rule.run_tokens),
        "host BIGINT, run BIGINT, pages BIGINT",
    )
    counts = lookup_join(
        aggregate_by(batch_counts, ["host", "run"], pages="sum(pages)"), hosts, ["host"]
    )
    thresholds = "stack(2, FALSE, plain_bar, TRUE, article_bar) AS (marked, bar)"
    boilerplate = counts.selectExpr("host", "run", "pages", thresholds).filter(
        "pages >= bar"
    )
    templates = aggregate_by(
        boilerplate, ["host", "marked"], template="collect_list(run)"
    )
    return materialize_large(templates, "templates")


def _find_long_repeats(
    distinct_pages: DataFrame, hosts: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return each distinct unmarked page's long runs that are frequent on its host, as ``repeats``.

    The number per host is unbounded, so they are collected per page. Hosts whose own threshold is
    at or below the long-run threshold are skipped, since their template already covers these runs.
    """
    min_pages = max(rule.long_pages, rule.pages)
    large_host_pages = lookup_join(
        distinct_pages,
        hosts.filter(f"plain_bar > {min_pages}").select("host"),
        ["host"],
        "semi",
    )
    runs = large_host_pages.select(*_CONTENT_KEY, "marked", "text").mapInArrow(
        partial(_emit_long_run_hashes, rule=rule),
        "host BIGINT, content BIGINT, marked BOOLEAN, run BIGINT",
    )
    counts = aggregate_by(runs, ["host", "run"], pages="count(DISTINCT content)")
    frequent_runs = materialize_large(
        counts.filter(f"pages >= {min_pages}").drop("pages"), "frequent-runs"
    )
    matched_runs = lookup_join(
        runs.filter("NOT marked"), frequent_runs, ["host", "run"], "semi"
    )
    return materialize_large(
        aggregate_by(matched_runs, _CONTENT_KEY, repeats="collect_set(run)"),
        "long-repeats",
    )


def extract_main_text(pages: DataFrame, rule: TemplateRule | None = None) -> DataFrame:
    """Extract the article from each page's full ``html`` as ``page_id``, ``url`` and ``text``.

    Scripts, styles, forms and elements marked up as menus, headers, footers, sidebars, notices,
    ads or comments are removed first, since they may differ on every page. The host's template
    is then removed according to ``rule``. Character references are decoded, whitespace within a
    block is collapsed, and blocks are joined with newlines.

    Returns one row per input row, with empty text if ``html`` is null, empty or has no article.
    Pages with identical blocks, such as duplicate rows, count as one page, and a marked article
    is never stripped to empty text. Pages with no host in their ``url`` are not compared with
    other pages. Other columns are ignored, and empty input produces an empty result.
    """
    rule = rule or TemplateRule()
    parsed = _read_pages(pages)
    eligible_pages = parsed.filter("host IS NOT NULL AND size > 0")
    content_counts = aggregate_by(
        eligible_pages, _CONTENT_KEY, original="min(place)", copies="count(*)"
    )
    duplicates = materialize_large(
        content_counts.filter("copies > 1").drop("copies"), "copied-pages"
    )
    distinct_pages = _deduplicate_pages(eligible_pages, duplicates)
    hosts = _plan_host_shards(distinct_pages, rule)
    annotated = lookup_join(
        parsed,
        _detect_templates(eligible_pages, duplicates, hosts, rule),
        ["host", "marked"],
    )
    annotated = lookup_join(
        annotated, _find_long_repeats(distinct_pages, hosts, rule), _CONTENT_KEY
    )
    return annotated.drop("content", "size", "place").mapInArrow(
        partial(_strip_templates, rule=rule), "page_id BIGINT, url STRING, text STRING"
    )
