"""Entity resolution steps from staged feeds to contacts with IDs, configured by a preset."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from kinfold.model import (
    CONTACT_COLUMNS,
    CONTACT_KEY,
    CONTACT_SORT_ORDER,
    VISITOR_KEY,
    Feeds,
)
from kinfold.operators import dedup, folding, linking
from kinfold.operators.cleaning import fill_defaults
from kinfold.operators.contenders import keep_contenders
from kinfold.operators.enrichment import propagate_attributes
from kinfold.operators.frames import with_columns
from kinfold.operators.matching import find_skewed_blocks, fold_case
from kinfold.operators.numbering import assign_ids, assign_ids_to_copies
from kinfold.rules import EMAIL_RULE, LITERAL, SOURCE_PRIORITY, MatchRule, Preset
from kinfold.sources.scratch import materialize


def dedupe_sightings(
    rapid: DataFrame, preset: Preset = LITERAL, ignore_case: bool = False
) -> DataFrame:
    """Deduplicate the staged rapid feed, keeping the latest sightings per name and IP address."""
    casefolded_keys = (
        {f"folded_{key}": fold_case(key) for key in VISITOR_KEY} if ignore_case else {}
    )
    df = with_columns(rapid, **casefolded_keys)
    keys = tuple(casefolded_keys) or VISITOR_KEY
    if preset.keep_tied_sightings:
        deduped = dedup.keep_latest(df, keys)
    else:
        merge_when = (
            None if preset.unknown_is_value else dedup.has_known_key(VISITOR_KEY)
        )
        deduped = dedup.merge_survivors(df, keys, merge_when=merge_when)
    return deduped.drop(*casefolded_keys)


def prepare_link_sources(
    staged: Feeds,
    preset: Preset = LITERAL,
    rule: MatchRule = EMAIL_RULE,
    priority: Sequence[str] = SOURCE_PRIORITY,
) -> tuple[Feeds, DataFrame | None]:
    """Return the feeds in ``priority``, with sightings deduplicated, and their skewed blocks."""
    sources = {feed: staged[feed] for feed in priority}
    skewed_blocks = find_skewed_blocks(sources.values(), rule)
    if "rapid" in sources:
        latest = dedupe_sightings(sources["rapid"], preset, rule.ignore_case)
        # Skewed blocks are processed separately, which reads the sightings a second time.
        if skewed_blocks is not None:
            latest = materialize(latest, "sightings", compact=True)
        sources["rapid"] = latest
    return sources, skewed_blocks


def dedupe_and_link_feeds(
    staged: Feeds,
    preset: Preset = LITERAL,
    rule: MatchRule = EMAIL_RULE,
    priority: Sequence[str] = SOURCE_PRIORITY,
) -> list[DataFrame]:
    """Deduplicate the sightings and link the feeds named in ``priority``; see ``link_steps``."""
    sources, skewed_blocks = prepare_link_sources(staged, preset, rule, priority)
    prefixed = {
        feed: linking.prefix_source_columns(df, feed) for feed, df in sources.items()
    }
    return linking.link_steps(
        prefixed, rule, skewed_blocks, prefer_known=not preset.unknown_is_value
    )


def combine_feeds(
    staged: Feeds,
    preset: Preset = LITERAL,
    rule: MatchRule = EMAIL_RULE,
    priority: Sequence[str] = SOURCE_PRIORITY,
) -> DataFrame:
    """Link the three feeds into the combined contact table, with one pair of dates per row."""
    linked = dedupe_and_link_feeds(staged, preset, rule, priority)[-1]
    return linking.project_contacts(linking.merge_source_dates(linked, priority))


def combine_feeds_lazily(sources: Feeds, preset: Preset) -> DataFrame:
    """Lazy variant of ``combine_feeds`` for sources from ``prepare_link_sources``."""
    prefixed = {
        feed: linking.prefix_source_columns(df, feed) for feed, df in sources.items()
    }
    linked = linking.link_lazily(prefixed, EMAIL_RULE, not preset.unknown_is_value)
    return linking.project_contacts(linking.merge_source_dates(linked, list(sources)))


def combine_prepared_with_counts(
    sources: Feeds,
    skewed_blocks: DataFrame | None,
    preset: Preset,
    every_row: bool = False,
) -> DataFrame:
    """Variant of ``combine_with_counts`` that takes the output of ``prepare_link_sources``."""
    prune_fn = None if every_row else partial(keep_contenders, preset=preset)
    combined = folding.link_with_counts(
        sources,
        EMAIL_RULE,
        skewed_blocks,
        CONTACT_COLUMNS,
        not preset.unknown_is_value,
        prune_fn,
    )
    combined = materialize(combined, "combined", compact=True)
    return with_columns(combined, copies=folding.cast_count("copies"))


def combine_with_counts(
    staged: Feeds, preset: Preset = LITERAL, every_row: bool = False
) -> DataFrame:
    """Materialize the combined table, with each row's duplicate count in ``copies``.

    A record repeated a million times in two feeds produces one row instead of 10^12. Unless
    ``every_row`` is set, skewed blocks are pruned to the rows that determine the contacts, their
    dates and their total ``copies``; see ``keep_contenders``.
    """
    return combine_prepared_with_counts(
        *prepare_link_sources(staged, preset), preset, every_row
    )


def enrich_combined(combined: DataFrame, preset: Preset = LITERAL) -> DataFrame:
    """Fill default values and propagate company attributes across the combined rows."""
    return propagate_attributes(
        fill_defaults(combined, preset),
        overwrite=preset.overwrite_facts,
        share_unknown=preset.unknown_is_value,
    )


def merge(combined: DataFrame, preset: Preset = LITERAL) -> DataFrame:
    """Enrich the output of ``combine_with_counts`` and deduplicate it by name and phone.

    ``copies`` stays above 1 only for rows left unmerged because their key is unknown.
    """
    merge_when = None if preset.unknown_is_value else dedup.has_known_key(CONTACT_KEY)
    with_reset_counts = with_columns(
        combined, copies=f"IF({merge_when}, 1L, copies)" if merge_when else "1L"
    )
    return dedup.merge_survivors(
        enrich_combined(with_reset_counts, preset),
        month_first=preset.month_first_recency,
        inherit_created=preset.inherit_created,
        merge_when=merge_when,
    )


def resolve(combined: DataFrame, preset: Preset = LITERAL) -> DataFrame:
    """Merge the output of ``combine_with_counts`` into contacts and assign IDs starting at 0."""
    merged = merge(combined, preset)
    if preset.unknown_is_value:
        return assign_ids(merged.drop("copies"), CONTACT_KEY)
    return assign_ids_to_copies(merged, CONTACT_SORT_ORDER)
