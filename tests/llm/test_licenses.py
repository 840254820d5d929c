"""License scans match a brute-force comparison of every passage with every template."""

import random
import re
import textwrap
from fractions import Fraction

import pytest

from neurotab.llm import queries
from neurotab.llm.license_templates import LICENSE_URLS, TEMPLATES, LicenseTemplate
from neurotab.llm.licenses import scan_licenses
from tests.building import collect_tuples
from tests.llm import brute_force
from tests.llm.building import (
    collect_by_id,
    documents,
    capture_physical_plans,
    make_sentence,
    words,
)


def to_template_bigrams(templates):
    return [
        (template.license, brute_force.bigrams(template.text)) for template in templates
    ]


def test_sample_documents_match_brute_force_without_python_udfs(
    spark, data_dir, given_texts
):
    rows = {}
    templates = to_template_bigrams(TEMPLATES)
    plans = capture_physical_plans(
        spark, lambda: rows.update(collect_by_id(queries.license_scan(spark, data_dir)))
    )
    assert plans and not any(re.search("Python|Pandas|Arrow", plan) for plan in plans)
    assert rows.keys() == given_texts.keys() and any(
        row.license for row in rows.values()
    )
    for doc_id, text in given_texts.items():
        expected = brute_force.licenses(text, templates, Fraction(4, 5))
        assert tuple(rows[doc_id]) == (
            doc_id,
            *(expected or [(None, None)])[0],
            ",".join(name for name, _ in expected),
        )


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_size_bounds_do_not_prune_valid_matches(spark, percent):
    rng = random.Random(percent)
    vocabulary = words(90, 1)
    templates = [
        LicenseTemplate(f"L{size}", " ".join(vocabulary[: size + 1]))
        for size in (1, 2, 3, 4, 6, 8, 9, 16, 24, 64)
    ]
    texts = [
        " ".join(vocabulary[:size] + words(rng.choice([0, 0, 1, 4]), size))
        for size in range(90)
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts), templates, percent))
    for doc_id, text in enumerate(texts):
        expected = brute_force.licenses(
            text, to_template_bigrams(templates), Fraction(percent, 100)
        )
        assert list(map(tuple, rows[doc_id].licenses)) == expected


def test_detects_reworded_wrapped_and_embedded_licenses(spark, either_join):
    longest_by_license = {
        name: text
        for name, text in sorted(TEMPLATES, key=lambda template: len(template.text))
    }
    comment = textwrap.indent(textwrap.fill(longest_by_license["GPL-2.0"], 50), "# ")
    # The copyright holder is fictional.
    cases = {
        f"Copyright (c) 2031 Some Made-up Holder\n{longest_by_license['MIT'].upper()}": [
            "MIT"
        ],
        longest_by_license["BSD-3-Clause"].replace("the copyright holder", "Acme"): [
            "BSD-3-Clause"
        ],
        longest_by_license["BSD-2-Clause"]: ["BSD-2-Clause"],
        f"{comment}\n#\n{make_sentence(500, 2)}": ["GPL-2.0"],
        f"{make_sentence(200_000, 3)}\r\nreleased under the MIT licence\r\n© 2031 Acme. All rights reserved": [
            "All-Rights-Reserved",
            "MIT",
        ],
        "This page is licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "He had no license to drive, and all his rights were reserved for later.": [],
    }
    rows = collect_by_id(scan_licenses(documents(spark, list(cases))))
    assert [
        [match.license for match in rows[doc_id].licenses]
        for doc_id in range(len(cases))
    ] == list(cases.values())


def test_detects_license_text_within_lines_and_across_paragraphs(spark):
    longest_by_license = {
        name: text
        for name, text in sorted(TEMPLATES, key=lambda template: len(template.text))
    }
    # The copyright holder is fictional.
    clauses = re.sub(
        r" (?=[12]\. |THIS SOFTWARE IS)", "\n\n", longest_by_license["BSD-2-Clause"]
    )
    clauses = clauses.replace("HOLDER OR", "ACME LTD OR")
    prefix = make_sentence(300, 4)
    suffix = make_sentence(300, 5)
    cases = {
        f"{prefix}\n\n{clauses}\n\n{suffix}": ["BSD-2-Clause"],
        f"{prefix} Released under the MIT License. {suffix}": ["MIT"],
        f"{prefix} Licensed under the Apache\nLicense, Version 2.0. {suffix}": [
            "Apache-2.0"
        ],
        f"{prefix} Licensed under the Apache License, Version 1.1. {suffix}": [],
        f"{prefix} It was licensed under the old rules. {suffix}": [],
    }
    rows = collect_by_id(scan_licenses(documents(spark, list(cases))))
    assert [
        [match.license for match in rows[doc_id].licenses]
        for doc_id in range(len(cases))
    ] == list(cases.values())


def test_handles_ties_null_ids_duplicates_and_column_collisions(spark):
    templates = [
        LicenseTemplate("B", "free for all"),
        LicenseTemplate("A", "Free, for all!"),
        LicenseTemplate("wordless", "..."),
    ]
    docs_df = documents(
        spark,
        [
            (None, None),
            (None, "free for all"),
            (1, ""),
            *[(1, "free for all")] * 2,
            (2, "free"),
        ],
    )
    scanned_df = scan_licenses(
        docs_df.selectExpr("*", "0 AS license", "0 AS doc"), templates
    )
    expected = [
        (None, None, None),
        (None, "A", 1.0),
        (1, None, None),
        *[(1, "A", 1.0)] * 2,
        (2, None, None),
    ]
    assert collect_tuples(scanned_df.select("doc_id", "license", "dice")) == expected
    assert scan_licenses(docs_df, templates=[]).where("license IS NULL").count() == 6


def test_requires_matching_version_and_detects_notices_in_copyright_lines(spark):
    # The copyright holder is fictional.
    cases = {
        "This library is licensed under the GNU Lesser General Public License, version 2.1": [
            "LGPL-2.1"
        ],
        "This work is licensed under a Creative Commons Attribution 3.0 International License": [
            "CC-BY-3.0"
        ],
        "This work is licensed under CC BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
        "This project is licensed under the Mozilla Public License, version 1.1": [
            "MPL-1.1"
        ],
        "Copyright (c) 2020 Acme - All rights reserved": ["All-Rights-Reserved"],
        "© 2021 Acme | Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Copyright 2020 Acme, released under the MIT License.": ["MIT"],
        "Released under the GNU GPL 3.0": ["GPL-3.0"],
        "This project is licensed under the GNU Lesser General Public License, version 2.5": [],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 5.0 International License": [],
        "This project is licensed under the GNU General Public License": [],
        "This project is licensed under the Zlib License": [],
        "This project is licensed under the Unlicense": ["Unlicense"],
        TEMPLATES[0].text.replace("version 3", "version 4"): [],
    }
    rows = collect_by_id(scan_licenses(documents(spark, list(cases))))
    assert [
        [match.license for match in rows[doc_id].licenses]
        for doc_id in range(len(cases))
    ] == list(cases.values())
    for doc_id, text in enumerate(cases):
        assert list(map(tuple, rows[doc_id].licenses)) == brute_force.licenses(
            text, to_template_bigrams(TEMPLATES), Fraction(4, 5)
        )


def test_detects_license_by_url_or_reference_to_its_terms(spark):
    prefix = make_sentence(30, 6)
    suffix = make_sentence(30, 7)
    cases = {
        f"{prefix} See <https://www.{url}/>. {suffix}": [spdx]
        for spdx, url in LICENSE_URLS.items()
    }
    cases |= {
        "https://creativecommons.org/licenses/by-nc-sa/3.0/deed.de": [
            "CC-BY-NC-SA-3.0"
        ],
        "https://creativecommons.org/licenses/by-nc-sa/1.0/": [],
        "If not, see <https://www.gnu.org/licenses/>.": [],
        "https://opensource.org/licenses/Zlib": [],
        "This project is licensed under the terms of the MIT license.": ["MIT"],
        f"{prefix} Distributed under the terms of the BSD 3-Clause License. {suffix}": [
            "BSD-3-Clause"
        ],
        "Shared under the terms of CC BY-ND 4.0": ["CC-BY-ND-4.0"],
        "You may use it under the terms of the license.": [],
        "Distributed under the terms of the Zlib License.": [],
        "Distributed under the terms of the BSD License.": [],
        "It was sold under the terms of the contract.": [],
    }
    rows = collect_by_id(scan_licenses(documents(spark, list(cases))))
    templates = to_template_bigrams(TEMPLATES)
    assert {
        text: [match.license for match in rows[doc_id].licenses]
        for doc_id, text in enumerate(cases)
    } == cases
    for doc_id, text in enumerate(cases):
        assert list(map(tuple, rows[doc_id].licenses)) == brute_force.licenses(
            text, templates, Fraction(4, 5)
        )
