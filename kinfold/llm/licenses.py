"""Detect the license of every file in a directory tree using only Spark SQL.

Headers and license files are matched to templates by cosine similarity of sparse TF-IDF vectors.
A file that declares no license inherits from the license file in its nearest ancestor directory.
"""

import json
import re
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    from_json,
    lit,
    posexplode,
)

from kinfold.functions.sql import comma_join, literal
from kinfold.llm.corpus import CHECKSUM_EXPR
from kinfold.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    UNRECOGNIZED_LICENSE,
)
from kinfold.operators.frames import with_columns, aggregate_by
from kinfold.operators.skew import lookup_join
from kinfold.sources.scratch import materialize

# Templates are broadcast, so their total length is capped.
MAX_TEMPLATE_CHARACTERS = 4 * 2**20

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)(-[^/]*|\.(txt|md|rst|lesser))?$"
)
_TERM_PATTERN = r"\p{L}+|\p{N}+(?:\.\p{N}+)?"
_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]*+"
_PARAGRAPH_END_PATTERN = r"\n\s*\n"
# To handle text without blank lines, also split where a sentence ends at a line break.
_ANY_PARAGRAPH_END_PATTERN = rf"{_PARAGRAPH_END_PATTERN}|(?<=[.!?])[ \t\r]*\n"
_SENTENCE_END_PATTERN = r"\n|(?<=[.;]) "
# Non-comment lines, which separate the comment blocks of a source file.
_CODE_LINE_PATTERN = r"(?m)^(?![ \t]*(?:#|//|/?\*|--|;|%)).*\n?"
_FILE_KEY = ("path", "checksum")
# Rounding tolerance for the cosine similarity bounds.
_TOLERANCE = 1e-6


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so Spark evaluates it once, not per element."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _extract_terms(text: str) -> str:
    """Return a SQL expression for the unigrams and bigrams of a text's words and numbers."""
    bigrams = "transform(slice(words, 2, size(words)), (word, i) -> concat(words[i], ' ', word))"
    words = f"regexp_extract_all(lower({text}), {literal(_TERM_PATTERN)}, 0)"
    return _let("words", words, f"concat(words, {bigrams})")


def _term_in(terms: Sequence[str]) -> str:
    return f"term IN ({comma_join(map(literal, sorted(terms)))})" if terms else "FALSE"


def _build_terms_pattern(terms: Iterable[str]) -> str:
    """Build a regex that matches the terms in lowercase text, branching on the first character."""

    def build_suffix_pattern(term: str) -> str:
        boundary = r"(?!\p{L})" if term[-1].isalpha() else ""
        return (
            _TERM_SEPARATOR_PATTERN.join(map(re.escape, term[1:].split(" "))) + boundary
        )

    words, numbers = [], []
    for prefix, group in groupby(sorted(terms), lambda term: term[0]):
        (words if prefix.isalpha() else numbers).append(
            f"{prefix}(?:{'|'.join(map(build_suffix_pattern, group))})"
        )
    return "|".join([rf"(?<!\p{{L}})(?:{'|'.join(words) or '(?!)'})", *numbers])


def _has_cue(index: DataFrame, min_similarity: float) -> str:
    """Return a SQL predicate that holds if any passage of ``text`` can reach ``min_similarity``.

    Cosine similarity is bounded by the norm of the template vector over the shared terms. Each
    template's shortest and most common terms are excluded while their combined norm stays below
    the threshold. Any match must therefore contain one of the remaining terms, called cues.
    """
    order_by = "length(term) * idf, term"
    cumulative_norm = (
        f"sqrt(sum(weight * weight) OVER (PARTITION BY template ORDER BY {order_by}))"
    )
    cue_terms = with_columns(index, reach=cumulative_norm).filter(
        col("reach") >= min_similarity - _TOLERANCE
    )
    cues = set(cue_terms.agg(collect_set("term")).first()[0])
    minimal_cues = (
        cue for cue in cues if " " not in cue or cues.isdisjoint(cue.split(" "))
    )
    return f"lower(text) RLIKE {literal(_build_terms_pattern(minimal_cues))}"


def _is_mostly_known(index: DataFrame, min_similarity: float) -> str:
    """Return a SQL predicate that holds if ``text`` as a whole can reach ``min_similarity``.

    Cosine similarity is bounded by the ratio of a passage's in-vocabulary norm to its full norm.
    Out-of-vocabulary terms are counted only once here, which can only loosen the bound.
    """
    idf_groups = (
        aggregate_by(index, ["idf"], terms="collect_set(term)").orderBy("idf").collect()
    )
    cases = "".join(f"WHEN {_term_in(terms)} THEN {idf}D " for idf, terms in idf_groups)
    idf = (
        _let("term", "get(known, border)", f"CASE {cases}END") if idf_groups else "NULL"
    )
    is_known = _term_in([term for _, terms in idf_groups for term in terms])
    boundaries = (
        "filter(sequence(0, size(known)), i -> NOT get(known, i) <=> get(known, i - 1))"
    )
    weights = f"transform(borders, (border, i) -> (1 + ln(get(borders, i + 1) - border)) * {idf})"
    squared_norm = (
        f"aggregate({weights}, 0D, (total, own) -> total + coalesce(own * own, 0))"
    )
    min_ratio = max(min_similarity - _TOLERANCE, 0) ** 2
    meets_threshold = f"{squared_norm} * {1 - min_ratio}D >= size(array_except(terms, known)) * {min_ratio}D"
    known_terms = f"sort_array(filter(terms, term -> {is_known}))"
    return _let(
        "terms",
        _extract_terms("text"),
        _let("known", known_terms, _let("borders", boundaries, meets_threshold)),
    )


def _compute_term_frequencies(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count (``uses``) and sublinear frequency (``tf``) of each term per ``text``."""
    terms = passages.selectExpr(*keys, f"explode({_extract_terms('text')}) AS term")
    return aggregate_by(terms, [*keys, "term"], uses="count(*)", tf="1 + ln(count(*))")


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build a TF-IDF index with one row per template and ``term``.

    Each row has the term count (``uses``), ``idf`` across licenses and L2-normalized ``weight``.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    template_array = from_json(lit(json.dumps(templates)), "ARRAY<ARRAY<STRING>>")
    texts = spark.range(1, numPartitions=1).select(posexplode(template_array))
    texts = texts.selectExpr("pos AS template", "col[0] AS license", "col[1] AS text")
    terms = _compute_term_frequencies(texts, ["template", "license"])
    doc_frequency = "size(collect_set(license) OVER (PARTITION BY term))"
    terms = with_columns(terms, idf=_idf(templates, doc_frequency))
    norm = "sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template))"
    weight = f"tf * idf / {norm} AS weight"
    return terms.selectExpr("term", "uses", "idf", "template", "license", weight)


def _idf(templates: Sequence[tuple[str, str]], holders: str) -> str:
    return f"1 + ln({len(dict(templates)) + 1} / ({holders} + 1))"


def _paragraph_windows(index: DataFrame) -> str:
    """Return a SQL expression for sliding windows over the paragraphs of ``text``.

    Each window holds the paragraphs that a template starting in its first paragraph could span.
    """
    word_counts = aggregate_by(
        index.filter("term NOT LIKE '% %'"), ["template"], words="sum(uses)"
    )
    max_words = word_counts.agg(F.max("words")).first()[0] or 0
    parts = f"split(text, {literal(_ANY_PARAGRAPH_END_PATTERN)})"
    paragraphs = f"filter({parts}, p -> p RLIKE {literal(_TERM_PATTERN)})"
    sizes = f"transform(paragraphs, p -> regexp_count(p, {literal(_TERM_PATTERN)}))"
    span = (
        f"aggregate(slice(sizes, i + 2, {max_words}), struct(1 AS taken, 0 AS words), (run, n) -> "
        f"IF(run.words < {max_words}, struct(run.taken + 1 AS taken, run.words + n AS words), run))"
    )
    windows = f"transform(paragraphs, (p, i) -> slice(paragraphs, i + 1, {span}.taken))"
    return _let("paragraphs", paragraphs, _let("sizes", sizes, windows))


def _extract_candidate_passages(
    files: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the passages that could match a template.

    A passage is a sentence, one or more consecutive paragraphs, a comment block or a license file.
    """
    segments = ", ".join(
        f"split(text, {literal(delimiter)})"
        for delimiter in (
            _SENTENCE_END_PATTERN,
            _PARAGRAPH_END_PATTERN,
            _CODE_LINE_PATTERN,
        )
    )
    full_text = "IF(is_license_file, array(text), array())"
    has_cue = _has_cue(index, min_similarity)
    candidate_files = materialize(
        files.filter(has_cue).select(*_FILE_KEY, "is_license_file", "text"), "cued"
    )
    segment_passages = candidate_files.selectExpr(
        *_FILE_KEY, f"explode(array_distinct(concat({segments}, {full_text}))) AS text"
    )
    windows = candidate_files.selectExpr(
        *_FILE_KEY, f"explode({_paragraph_windows(index)}) AS stretch"
    )
    prefixes = "transform(stretch, (p, i) -> array_join(slice(stretch, 1, i + 1), ' '))"
    window_passages = windows.selectExpr(*_FILE_KEY, f"explode({prefixes}) AS text")
    candidates = segment_passages.union(window_passages).filter(
        f"{has_cue} AND {_is_mostly_known(index, min_similarity)}"
    )
    return with_columns(candidates, passage="unhex(sha2(text, 256))")


def _find_best_matches(
    passages: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best license match, if any, for each distinct ``passage`` as ``declared``."""
    vocabulary = broadcast(index.select("term", "idf").distinct())
    distinct_passages = passages.select("passage", "text").distinct()
    terms = _compute_term_frequencies(distinct_passages, ["passage"]).join(
        vocabulary, "term", "left"
    )
    # Out-of-vocabulary terms, such as names and years, get the minimum IDF.
    terms = with_columns(terms, own="tf * coalesce(idf, 1)")
    terms = with_columns(
        terms,
        length="sqrt(sum(own * own) OVER (PARTITION BY passage))",
        known_length="sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY passage))",
    )
    # Cosine similarity is bounded by the ratio of a passage's in-vocabulary norm to its full norm.
    candidates = terms.filter(expr("round(known_length / length, 9)") >= min_similarity)
    shared_terms = candidates.join(broadcast(index.drop("uses", "idf")), "term")
    matches = aggregate_by(
        shared_terms,
        ["passage", "template", "license"],
        similarity="round(sum(own * weight / length), 9)",
        evidence="round(sum(own * weight), 9)",
    ).filter(col("similarity") >= min_similarity)
    best_match = f"max(struct(license <> {literal(ALL_RIGHTS_RESERVED)} AS grants, evidence, license, similarity))"
    return aggregate_by(matches, ["passage"], declared=best_match)


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the nearest license file in each ``directory`` or its ancestors."""
    sort_keys = "declared IS NULL AS unrecognized, path"
    directory_licenses = aggregate_by(
        files.filter("is_license_file").withColumnRenamed("directory", "ancestor"),
        ["ancestor"],
        offer=f"min(struct({sort_keys}, declared.license, declared.similarity))",
    )
    directories = files.selectExpr(
        "directory", "split(directory, '/') AS steps"
    ).distinct()
    ancestors = directories.selectExpr(
        "directory",
        "explode(transform(steps, (step, depth) -> "
        "array_join(array_append(slice(steps, 1, depth), ''), '/'))) AS ancestor",
    )
    ancestor_licenses = lookup_join(
        ancestors, directory_licenses, ["ancestor"], "inner"
    )
    return aggregate_by(
        ancestor_licenses, ["directory"], offer="max_by(offer, length(ancestor))"
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Detect the license of each file, given its ``doc_id``, ``path`` and ``text``.

    ``templates`` holds (license name, text) pairs. A header can appear anywhere in a file and span
    multiple paragraphs. Among matches that reach ``min_similarity``, the one with the highest
    matched weight is chosen, with ties going to the name that sorts last. Any license takes
    precedence over "All rights reserved". A license file (``LICENSE``, ``COPYING``, etc.) with no
    match is reported as ``NOASSERTION`` and still overrides those in ancestor directories. If a
    directory has several license files, the first recognized one in path order is used.

    Returns one row per input row, including duplicates: ``doc_id``, the normalized ``path``,
    ``license``, its ``origin`` (``header``, ``license_file`` or ``inherited``), the cosine
    ``similarity`` and the ``license_path`` of the file that declares it. The last four are null
    if no license applies. Null or empty text declares no license, and a null path inherits none.
    """
    normalized_path = (
        "array_join(filter(split(path, '/'), step -> step NOT IN ('', '.')), '/')"
    )
    files = files.selectExpr(
        "doc_id", f"{normalized_path} AS path", f"{CHECKSUM_EXPR} AS checksum", "text"
    )
    files = with_columns(
        files,
        directory="left(path, length(path) - length(substring_index(path, '/', -1)))",
        is_license_file=f"coalesce(path RLIKE {literal(_LICENSE_FILE_PATTERN)}, FALSE)",
    )
    index = materialize(
        _build_template_index(files.sparkSession, templates), "templates"
    )
    passages = materialize(
        _extract_candidate_passages(files, index, min_similarity), "passages"
    )
    matched = lookup_join(
        passages, _find_best_matches(passages, index, min_similarity), ["passage"]
    )
    declared = aggregate_by(matched, _FILE_KEY, declared="max(declared)")
    scanned = materialize(
        lookup_join(files.drop("text"), declared, _FILE_KEY, null_safe=True), "scanned"
    )
    file_license = "struct(declared IS NULL AS unrecognized, path, declared.license, declared.similarity)"
    resolved = with_columns(
        lookup_join(scanned, _resolve_inherited_licenses(scanned), ["directory"]),
        origin="CASE WHEN is_license_file THEN 'license_file' WHEN declared IS NOT NULL"
        " THEN 'header' WHEN offer IS NOT NULL THEN 'inherited' END",
        offer=f"IF(is_license_file OR declared IS NOT NULL, {file_license}, offer)",
    )
    return resolved.selectExpr(
        "doc_id",
        "path",
        f"IF(offer.unrecognized, {literal(UNRECOGNIZED_LICENSE)}, offer.license) AS license",
        "origin",
        "offer.similarity",
        "offer.path AS license_path",
    )
