"""The copyright holders and the custom "House" license in these tests are fictional."""

import random
import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from issuemill.llm import queries
from issuemill.llm.license_texts import FULL_TEXTS
from issuemill.llm.licenses import SPELLING_VARIANTS, read_license_files, scan_licenses
from tests.llm.corpus import (
    LARGE_SCALE_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    load_sample_texts,
)
from tests.support import collect_sorted_rows, settings

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
CASES = [
    (
        f"The MIT Licence\r\n\r\nCopyright (c) 2020 A. Nobody\r\n{MIT.upper()}",
        "MIT",
        ["MIT"],
    ),
    (
        textwrap.indent(textwrap.fill(MIT, 14, break_long_words=False), " * "),
        "MIT",
        ["MIT"],
    ),
    (MIT.replace("sublicense", "sub-licence").replace(" and ", " & "), "MIT", ["MIT"]),
    (
        f"# © Nobody Ltd\n# All rights reserved.\n{BSD.replace('HOLDER', 'OWNER')}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (f"MIT License Copyright (c) 2020 Nobody {' '.join(MIT.split())}", "MIT", ["MIT"]),
    ("Copyright 2020 Foo Ltd. Licensed under the MIT License.", "MIT", ["MIT"]),
    (f"Copyright The Foo Authors\n\n{MIT}", "MIT", ["MIT"]),
    (f"{' ' * 5000}(c) 2020 Dr. A. B. Nobody, Inc. and others\n{MIT}", "MIT", ["MIT"]),
    (
        f"Copyright 2020 {'Nobody, ' * 100_000}All rights reserved. {MIT}",
        "MIT",
        ["MIT"],
    ),
    (f"Copyright 2020 Foo Ltd. Not for use in lifts.\n{MIT}", None, []),
    (MIT.replace("free of charge", "for a fee"), None, []),
    (f"{MIT}\nNot for use in lifts.", None, []),
    ("We like that it is released under the MIT License.", None, []),
    ("Intro.\nRELEASED under the mit licence!\nOutro.", None, ["MIT"]),
    (
        "Intro.\n\nLicensed under the Apache\nLicense, Version 2.0.\n \nOutro.",
        None,
        ["Apache-2.0"],
    ),
    ("words " * 200_000 + "\n// SPDX-License-Identifier: ISC", None, ["ISC"]),
    *[(text, None, []) for text in EDGE_CASE_TEXTS],
]


@pytest.mark.parametrize("max_broadcast", [10_000, 0])
def test_matching_ignores_formatting_but_not_changed_terms(spark, max_broadcast):
    docs = documents(spark, [(n, case[0]) for n, case in enumerate(CASES)])
    with settings(spark, LARGE_SCALE_SETTINGS):
        result_df = scan_licenses(docs, max_broadcast=max_broadcast).drop(
            "canonical_sha256"
        )
        assert collect_sorted_rows(result_df) == [
            (n, *case[1:]) for n, case in enumerate(CASES)
        ]


def test_canonical_digests_match_reference_normalizer(spark):
    rng = random.Random(4)
    notices = [
        "Copyright (C) 1999 J. Doe.",
        "© Zoë & Co.",
        "COPYRIGHT Some Team.",
        "(c) 2020 Al.",
    ]
    words = [
        *SPELLING_VARIANTS,
        "&",
        "Übung",
        "x2",
        "(c) Grant",
        "copyright notice",
        "--",
        "HTTPS://A.b",
    ]

    def generate_text_and_digest():
        sentences = [f"We {' '.join(rng.choices(words, k=6))} say." for _ in range(3)]
        parts = rng.sample([*sentences, *rng.choices(notices, k=2)], 5)
        text = "".join(part + rng.choice([" ", "\n", "\r\n  # "]) for part in parts)
        terms = (
            " ".join(part for part in parts if part in sentences)
            .lower()
            .replace("&", " and ")
        )
        tokens = "".join(char if char.isalnum() else " " for char in terms).split()
        return (
            text,
            sha256(
                "".join(
                    SPELLING_VARIANTS.get(token, token) for token in tokens
                ).encode()
            ).hexdigest(),
        )

    texts, digests = zip(*[generate_text_and_digest() for _ in range(200)])
    result_df = scan_licenses(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df, "doc_id", "canonical_sha256") == list(
        enumerate(digests)
    )


def test_custom_catalog_with_null_ids_and_duplicates(spark):
    entries = [
        ("House-2", "Share, with care."),
        ("House-1", "SHARE WITH CARE"),
        ("Void", None),
    ]
    catalog = spark.createDataFrame(entries, "license_id string, text string")
    docs = documents(spark, [(None, "share with care"), (1, "..."), (1, "...")])
    assert collect_sorted_rows(scan_licenses(docs, catalog)) == [
        (None, sha256(b"sharewithcare").hexdigest(), "House-1", ["House-1", "House-2"]),
        (1, sha256(b"").hexdigest(), None, []),
    ]
    assert scan_licenses(documents(spark, []), catalog).isEmpty()


def test_reads_catalog_from_license_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Share,\n\nwith care.\n")
    docs = documents(spark, [(1, "SHARE with care"), (2, "with care")])
    result_df = scan_licenses(docs, read_license_files(spark, str(tmp_path)))
    assert collect_sorted_rows(result_df, "doc_id", "whole_text_license") == [
        (1, "House-1.0"),
        (2, None),
    ]


def test_long_licenses_are_matched_by_digest(spark):
    license_dir = Path("/usr/share/common-licenses")
    if not license_dir.is_dir():
        pytest.skip("this system ships no licence texts")
    apache, gpl, mozilla = (
        (license_dir / name).read_text() for name in ("Apache-2.0", "GPL-3", "MPL-2.0")
    )
    cases = [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2020 A. Nobody"),
            "Apache-2.0",
        ),
        (apache.split("APPENDIX")[0], "Apache-2.0"),
        (textwrap.indent(gpl.replace("https:", "http:"), "# "), "GPL-3.0-only"),
        (mozilla.replace("License ", "Licence ").upper(), "MPL-2.0"),
        (apache.replace("irrevocable", "revocable"), None),
    ]
    result_df = scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    expected = [(n, license_id) for n, (_, license_id) in enumerate(cases)]
    assert collect_sorted_rows(result_df, "doc_id", "whole_text_license") == expected


def test_query_detects_all_notices_without_python_udfs(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }

    def normalize(line):
        return "".join(filter(str.isalnum, line.lower()))

    def detect_licenses(text):
        lines = set(map(normalize, text.split("\n")))
        return ",".join(
            name for notice, name in notices.items() if normalize(notice) in lines
        )

    result_df = queries.license_scan(spark, sample_dir)
    expected = [
        (doc_id, detect_licenses(text))
        for doc_id, text in load_sample_texts(sample_dir)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "licenses") == expected
    assert any(names for _, names in expected) and not uses_python_udf(result_df)
