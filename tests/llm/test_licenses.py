import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from winnowry.llm.jobs import scan_licenses
from winnowry.llm.licenses import find_licenses, load_standard_templates
from winnowry.llm.template_automaton import Template
from winnowry.llm.words import normalized_words

# The copyright holder is fictional.
ISC_LICENSE_HEADER = """ * Copyright (c) 2020, Example Widgets Ltd.
 *
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
 * granted, provided that the above copyright notice and this permission notice appear in all copies.
 *
 * The software is provided "as is" and Example Widgets Ltd. disclaims all warranties with regard to this software
 * including all implied warranties of merchantability and fitness. In no event shall the author be liable for any
 * special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data
 * or profits, whether in an action of contract, negligence or other tortious action, arising out of or in
 * connection with the use or performance of this software."""


def labels(text):
    return {
        template.label
        for template in load_standard_templates()
        if list(template.matches(normalized_words(text.encode())))
    }


@pytest.mark.parametrize(
    "markup, pattern",
    [
        ("a a b", "aab"),
        (
            "a <<beginOptional>> b <<beginOptional>> c <<endOptional>> <<endOptional>> a",
            "a(bc?)?a",
        ),
        (
            'a <<var;name="x";words="1,3">> b <<beginOptional>> c c <<endOptional>>',
            "a.{1,3}b(cc)?",
        ),
        (
            '<<var;name="x";words="0,2">> c <<var;name="y";match="a b|b|a">> b',
            ".{0,2}c(ab|b|a)b",
        ),
    ],
)
def test_template_automaton_matches_equivalent_regex(markup, pattern):
    template = Template("test", markup)
    text = "".join(random.Random(0).choices("abc", k=400))
    expected = {}
    for end in range(len(text) + 1):
        for start in reversed(range(max(0, end - 10), end)):
            if re.fullmatch(pattern, text[start:end]):
                expected[end] = start
    assert (
        {
            end: start
            for start, end in template.matches([letter.encode() for letter in text])
        }
        == expected
        != {}
    )


@pytest.mark.parametrize(
    "markup",
    ["a <<endOptional>>", "a <<beginOptional>> b", "a <<other>>", '<<var;name="x">>'],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Template("test", markup)


@pytest.mark.parametrize(
    "text, expected",
    [
        (ISC_LICENSE_HEADER, {"isc"}),
        (
            ISC_LICENSE_HEADER.replace("and distribute", "and/or distribute").partition(
                "\n"
            )[2],
            {"isc"},
        ),
        (ISC_LICENSE_HEADER.replace("any purpose", "any peaceful purpose"), set()),
        (ISC_LICENSE_HEADER.replace("with or without fee", "without fee"), set()),
        (ISC_LICENSE_HEADER.replace("the author", generate_text(0, 13)), set()),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            {"gpl-3"},
        ),
        (
            "Published under a Creative Commons Attribution-ShareAlike 4.0 license",
            {"cc-by-sa"},
        ),
        (
            "Licensed under CC BY 4.0. All rights reserved",
            {"cc-by", "all-rights-reserved"},
        ),
        ("MIT has a license office.", set()),
    ],
)
def test_mandatory_wording_must_match_exactly(text, expected):
    assert labels(text) == expected


def test_scan_licenses_on_known_examples_and_edge_cases(spark, tmp_path):
    expected_by_text = {
        "Released under the MIT License.": (5, 1, 1, 1, "mit", "mit", 1),
        "CC-BY-NC cc_by_nc, apache license (version 2.0)": (
            11,
            3,
            0,
            6,
            "apache-2,cc-by-nc",
            "apache-2,cc-by-nc",
            0,
        ),
        "écc by nc; cc by ncx; all rights reserved; x": (
            10,
            0,
            None,
            None,
            "",
            "all-rights-reserved",
            0.3,
        ),
        f"{generate_text(0, 99_995)} licensed under cc by nc": (
            10**5,
            1,
            99_997,
            99_997,
            "cc-by-nc",
            "cc-by-nc",
            5e-5,
        ),
    }
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(expected_by_text), *edge_case_rows()])
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = Counter(
        (doc_id, *values) for doc_id, values in enumerate(expected_by_text.values())
    )
    for doc_id, text in edge_case_rows():
        expected[
            doc_id,
            len(re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "")),
            0,
            None,
            None,
            "",
            "",
            0,
        ] += 1
    assert collect_row_counts(scan_licenses(spark, str(tmp_path))) == expected


def test_empty_input(spark):
    assert find_licenses(documents(spark, [])).collect() == []
