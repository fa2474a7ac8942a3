"""Test license detection on synthetic file trees."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from kinfold.llm import licenses
from kinfold.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    UNRECOGNIZED_LICENSE,
)
from kinfold.llm.licenses import scan_licenses
from tests.llm.support import make_df, sort_null_safe, random_prose, collect_sorted_rows

LICENSE_TEXTS = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def scan(spark, files, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    return scan_licenses(
        make_df(spark, rows, "doc_id BIGINT, path STRING, text STRING"), **options
    )


def test_detects_every_template_in_header_comment(spark):
    def make_source_file(license_text):
        lines = [
            "Copyright 2020 Ann Lee. All rights reserved.",
            *textwrap.wrap(license_text, 130),
        ]
        return "".join(f"// {line}\n" for line in lines) + random_prose(1, 300)

    result_df = scan(
        spark,
        [(f"{n}.c", make_source_file(text)) for n, (_, text) in enumerate(TEMPLATES)],
    )
    assert collect_sorted_rows(result_df, "doc_id", "license") == sort_null_safe(
        enumerate(name for name, _ in TEMPLATES)
    )


def test_matches_multi_paragraph_license_in_full(spark):
    boundary_pattern = (
        r"\s+(?=The above copyright|TH(?:E|IS) SOFTWARE IS PROVIDED|\d\. )"
    )
    prefix = random_prose(1, 3_000)
    suffix = random_prose(2, 3_000)
    layouts = [
        ("{}", "\n\n"),
        (f"# Title\r\n\r\n{prefix}\r\n\r\n{{}}\r\n\r\n{suffix}", "\r\n\r\n"),
        (f'"""Helpers.\n\n{{}}\n"""\n\n{suffix}', "\n\n"),
        (f"/*\n{{}}\n*/\n\n{suffix}", "\n  \n  "),
        (f"{prefix}.\n{{}}\n{suffix}", "\n"),
    ]
    cases = [
        (
            name,
            layout.format(
                re.sub(boundary_pattern, separator, LICENSE_TEXTS[name].strip())
            ),
        )
        for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")
        for layout, separator in layouts
    ]
    result_df = scan(spark, [(f"{n}.txt", text) for n, (_, text) in enumerate(cases)])
    assert collect_sorted_rows(
        result_df, "doc_id", "license", "similarity"
    ) == sort_null_safe((n, name, 1.0) for n, (name, _) in enumerate(cases))


def test_detects_notices_anywhere_and_ignores_incidental_mentions(spark):
    expected_by_text = {
        f"{random_prose(1, 100_000)}. Licensed under CC BY-NC 4.0. {random_prose(2, 9)}": "CC-BY-NC-4.0",
        "THIS LIBRARY IS RELEASED UNDER THE MIT LICENSE": "MIT",
        f"{random_prose(3, 50)}\nAll rights reserved.": ALL_RIGHTS_RESERVED,
        "The pilot's license was under the seat.": None,
        "Copyright law is the subject of this work.": None,
    }
    result_df = scan(spark, [(None, text) for text in expected_by_text])
    assert collect_sorted_rows(result_df, "doc_id", "license") == list(
        enumerate(expected_by_text.values())
    )


def test_detects_notices_without_specific_keywords(spark):
    expected_by_text = {
        "Released under CC-BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under CC-BY-SA 4.0.": "CC-BY-SA-4.0",
        "CC-BY-4.0": "CC-BY-4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International": "CC-BY-NC-4.0",
        LICENSE_TEXTS["ISC"][LICENSE_TEXTS["ISC"].index("THE SOFTWARE") :]: "ISC",
    }
    files = [
        (f"{n}.txt", f"{random_prose(n, 40)}\n\n{text}")
        for n, text in enumerate(expected_by_text)
    ]
    result_df = scan(spark, [*files, ("LICENSE", LICENSE_TEXTS["MIT"])])
    assert collect_sorted_rows(result_df, "doc_id", "license") == list(
        enumerate([*expected_by_text.values(), "MIT"])
    )


@pytest.mark.parametrize("least", [0.3, 0.75, 1.0])
def test_prefilters_do_not_change_results(spark, monkeypatch, least):
    template_words = [text.split() for _, text in TEMPLATES]
    files = [(None, "-".join(words)) for words in template_words]
    files += [(None, " ".join(words[len(words) // 2 :])) for words in template_words]
    files += [
        (None, " ".join([*words, random_prose(n, n % 40)]))
        for n, words in enumerate(template_words)
    ]
    prefiltered_results = sort_null_safe(
        scan(spark, files, min_similarity=least).collect()
    )
    monkeypatch.setattr(licenses, "_has_cue", lambda *_: "TRUE")
    monkeypatch.setattr(licenses, "_is_mostly_known", lambda *_: "TRUE")
    assert prefiltered_results == sort_null_safe(
        scan(spark, files, min_similarity=least).collect()
    )


def test_inherits_from_nearest_license_file(spark):
    cases = [
        ("LICENSE", LICENSE_TEXTS["MIT"], "MIT", "license_file", "LICENSE"),
        (
            "a/COPYING.txt",
            LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "license_file",
            "a/COPYING.txt",
        ),
        ("a/LICENSE-ISC", LICENSE_TEXTS["ISC"], "ISC", "license_file", "a/LICENSE-ISC"),
        (
            "a/own/licence",
            "Ask us first.",
            UNRECOGNIZED_LICENSE,
            "license_file",
            "a/own/licence",
        ),
        ("top.c", None, "MIT", "inherited", "LICENSE"),
        ("ab/license.py", "", "MIT", "inherited", "LICENSE"),
        ("/a//./deep/er/x.c", "code", "GPL-3.0", "inherited", "a/COPYING.txt"),
        ("a/own/x.c", "code", UNRECOGNIZED_LICENSE, "inherited", "a/own/licence"),
        *[("a/y.c", LICENSE_TEXTS["Apache-2.0"], "Apache-2.0", "header", "a/y.c")] * 2,
        ("a/y.c", "another text", "GPL-3.0", "inherited", "a/COPYING.txt"),
        (None, "code", None, None, None),
    ]
    result_df = scan(spark, [case[:2] for case in cases])
    assert collect_sorted_rows(
        result_df, "doc_id", "license", "origin", "license_path"
    ) == sort_null_safe((doc_id, *case[2:]) for doc_id, case in enumerate(cases))


def test_score_equals_tf_idf_cosine_similarity(spark):
    templates = [("A", "license to use and to copy"), ("B", "license to sell")]
    text = "a license to use and to share"

    def count_terms(passage):
        return Counter([*passage.split(), *pairwise(passage.split())])

    def vectorize(passage):
        doc_frequencies = Counter(
            term for _, license_text in templates for term in count_terms(license_text)
        )
        idf = {
            term: 1 + math.log(3 / (count + 1))
            for term, count in doc_frequencies.items()
        }
        weights = {
            t: (1 + math.log(n)) * idf.get(t, 1)
            for t, n in count_terms(passage).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(text).get(t, 0)
        for t, weight in vectorize(templates[0][1]).items()
    )
    result_df = scan(spark, [("x", text)], templates=templates, min_similarity=0.1)
    assert collect_sorted_rows(result_df, "license", "similarity") == [
        ("A", pytest.approx(cosine))
    ]


def test_handles_empty_input(spark):
    assert scan(spark, []).isEmpty()
