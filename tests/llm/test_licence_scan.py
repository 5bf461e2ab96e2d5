"""Tests for licence detection. All repositories and authors are fictional."""

import math
import random
from collections import Counter
from string import ascii_lowercase

import pytest

from holdfast.llm.licence_scan import builtin_templates, match_notices, scan_licences
from holdfast.llm.licence_templates import SPDX_TAGS, TEMPLATES
from holdfast.sources.tables import create_local_table
from tests.llm.support import collect_by_id, make_documents, make_dirty_table

FILE_COLUMNS = "doc_id bigint, repository string, path string, text string"
LICENCE_TEXTS = dict(TEMPLATES)


def as_comment(text):
    words = text.split()
    lines = [
        " * " + " ".join(words[start : start + 11])
        for start in range(0, len(words), 11)
    ]
    return "\n".join(
        [
            "/* Copyright 2020 Example Ltd.",
            " * All rights reserved.",
            " *",
            *lines,
            " */",
            "int x;",
        ]
    )


def test_detects_every_template_in_line_wrapped_comment(spark):
    templates = TEMPLATES + SPDX_TAGS
    rows = [
        (doc_id, "r", f"{doc_id}.c", as_comment(text))
        for doc_id, (_, text) in enumerate(templates)
    ]
    result_df = scan_licences(
        create_local_table(spark, rows, FILE_COLUMNS), builtin_templates(spark)
    )
    assert collect_by_id(result_df, "licence") == {
        doc_id: licence for doc_id, (licence, _) in enumerate(templates)
    }


def test_files_inherit_from_the_nearest_recognised_licence_file(spark):
    cases = [
        ("r", "LICENSE", LICENCE_TEXTS["MIT"], ("MIT", 0, "licence_file")),
        ("r", "a/b/c/deep.py", "pass", ("MIT", 0, "inherited")),
        (
            "r",
            "lib/COPYING.md",
            LICENCE_TEXTS["GPL-2.0"],
            ("GPL-2.0", 2, "licence_file"),
        ),
        ("r", "./lib//x/util.py", None, ("GPL-2.0", 2, "inherited")),
        ("r", "library/util.py", "", ("MIT", 0, "inherited")),
        (
            "r",
            "lib/x/own.py",
            "code\n" * 50_000 + LICENCE_TEXTS["Apache-2.0"],
            ("Apache-2.0", 5, "header"),
        ),
        (
            "r",
            "lib/x/LICENSE.txt",
            "Ask us about a license for your fleet.",
            ("GPL-2.0", 2, "inherited"),
        ),
        (
            "other",
            "lib/util.py",
            "My driving licence is under the sofa.",
            (None, None, "none"),
        ),
        ("dual", "LICENSE-B", LICENCE_TEXTS["ISC"], ("ISC", 8, "licence_file")),
        ("dual", "LICENSE-A", LICENCE_TEXTS["MIT"], ("MIT", 9, "licence_file")),
        ("dual", "main.c", "", ("ISC", 8, "inherited")),
        ("r", None, "pass", (None, None, "none")),
        (None, "LICENSE", LICENCE_TEXTS["MIT"], ("MIT", 12, "licence_file")),
        (None, "main.c", "", (None, None, "none")),
        ("tool", "MIT-LICENSE", LICENCE_TEXTS["MIT"], ("MIT", 14, "licence_file")),
        ("tool", "src/license.py", LICENCE_TEXTS["ISC"], ("ISC", 15, "header")),
        ("tool", "src/main.py", "", ("MIT", 14, "inherited")),
    ]
    files_df = create_local_table(
        spark, [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)], FILE_COLUMNS
    )
    result_df = scan_licences(make_dirty_table(files_df), builtin_templates(spark))
    assert collect_by_id(result_df, "licence", "declared_in", "origin") == {
        doc_id: case[3] for doc_id, case in enumerate(cases)
    }
    assert scan_licences(files_df.limit(0), builtin_templates(spark)).count() == 0


def test_primary_licence_takes_precedence_over_bundled_or_mentioned_licences(spark):
    clauses = (
        LICENCE_TEXTS["BSD-3-Clause"].replace(": ", ":\n\n").replace(". ", ".\n\n")
    )
    terms = "\n\n".join(
        f"{section}. Nothing in this section of the license binds a carrier."
        for section in range(9)
    )
    cases = [
        (
            "BSD-3-Clause",
            f"BSD 3-Clause License\n\nCopyright 2020 Example Ltd.\n\n{clauses}\n\n{terms}",
        ),
        ("BSD-2-Clause", clauses.rpartition("\n\n")[0] + f"\n\n{terms}"),
        (
            "Apache-2.0",
            f"Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/\n\n{terms}",
        ),
        (
            "GPL-1.0",
            f"GNU GENERAL PUBLIC LICENSE\n Version 1, February 1989\n\n{terms}",
        ),
        (
            "LGPL-3.0",
            f"GNU LESSER GENERAL PUBLIC LICENSE\r\nVersion 3, 29 June 2007\r\n\r\n{terms}",
        ),
        ("CC0-1.0", f"Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n{terms}"),
        (
            "ISC",
            f"Not under the GNU General Public License.\n\n{terms}\n\n{LICENCE_TEXTS['ISC']}\n\n{terms}",
        ),
    ]
    rows = [
        (doc_id, str(doc_id), "LICENSE", f"{text}\n\n{LICENCE_TEXTS['MIT']}")
        for doc_id, (_, text) in enumerate(cases)
    ]
    result_df = scan_licences(
        create_local_table(spark, rows, FILE_COLUMNS), builtin_templates(spark)
    )
    assert collect_by_id(result_df, "licence") == {
        doc_id: licence for doc_id, (licence, _) in enumerate(cases)
    }


def test_cosine_similarities_match_reference_tfidf(spark):
    rng = random.Random(9)
    vocabulary = [f"w{letter}" for letter in ascii_lowercase]
    templates = [rng.choices(vocabulary[:20], k=12) for _ in range(8)]
    texts = [rng.choices(vocabulary, k=15) for _ in range(20)]
    doc_freq = Counter(term for words in templates for term in set(words))

    def compute_normalised_tfidf(words):
        counts = Counter(words)
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(9 / (1 + doc_freq.get(t, 2))))
            for t, n in counts.items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    def find_nearest_template(words):
        cosines = [
            sum(
                weight * compute_normalised_tfidf(template)[t]
                for t, weight in compute_normalised_tfidf(words).items()
            )
            for template in templates
        ]
        return str(cosines.index(max(cosines))), pytest.approx(max(cosines), abs=1e-6)

    rows = [
        (str(template_id), " ".join(words))
        for template_id, words in enumerate(templates)
    ]
    templates_df = create_local_table(spark, rows, "licence string, template string")
    result_df = match_notices(
        make_documents(spark, map(" ".join, texts)), templates_df, 0.0, ("w",)
    )
    assert collect_by_id(result_df, "licence", "cosine") == dict(
        enumerate(map(find_nearest_template, texts))
    )


def test_detects_notice_inline_with_other_text(spark):
    js_code = "var width = height * scale; function draw(canvas) { return canvas.fill(red, green, blue) }"
    cases = [
        (licence, f"{js_code} {text.rstrip('.')} {js_code}")
        for licence, text in TEMPLATES + SPDX_TAGS
    ]
    cases += [
        ("MIT", f"/*! Released under the MIT License */{js_code * 2000}"),
        ("MIT", f"{js_code} released under the\nMIT license {js_code}"),
        (
            "MIT",
            f"{js_code}. This library is released under the terms of the MIT License. {js_code}",
        ),
        ("ISC", " ".join(as_comment(LICENCE_TEXTS["ISC"]).split()) + js_code),
        (None, f"{js_code} ask us about a license for your fleet {js_code}"),
        (
            None,
            "My driving licence is under the sofa. The public needs no permission to read version 2.0 at MIT.",
        ),
    ]
    rows = [
        (doc_id, "r", f"{doc_id}.js", text) for doc_id, (_, text) in enumerate(cases)
    ]
    actual = collect_by_id(
        scan_licences(
            create_local_table(spark, rows, FILE_COLUMNS), builtin_templates(spark)
        ),
        "licence",
    )
    mismatches = [
        (licence, actual[doc_id])
        for doc_id, (licence, _) in enumerate(cases)
        if actual[doc_id] != licence
    ]
    assert not mismatches, f"{len(mismatches)} of {len(cases)}"
