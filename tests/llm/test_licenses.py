"""Test license detection. The copyright holders and the custom license are fictional."""

import random
import re
import textwrap
from itertools import combinations
from pathlib import Path

import pytest

from carecorpus.llm import licenses, queries
from carecorpus.llm.license_texts import get_builtin_license_texts
from carecorpus.llm.licenses import find_licenses, read_license_texts
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    read_column_by_doc_id,
)
from tests.support import assert_rows_equal, get_physical_plan, random_texts

LICENSE_TEXTS = dict(reversed(get_builtin_license_texts()))
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]


def test_matches_only_equivalent_license_texts(documents_of):
    bsd_variant = (
        BSD.replace("HOLDER OR", "OWNER OR").replace("1. ", "* ").replace("2. ", "(b) ")
    )
    commented_mit = MIT.replace("\n", "\n// ").replace('"', "”").replace(" and ", " & ")
    cases = [
        (f"MIT Licence\r\n\r\nCopyright (c) 2020 Nobody\r\n{MIT.upper()}", "MIT"),
        (f"// © Nobody{commented_mit}", "MIT"),
        (
            f"Copyright 1999 Nobody.\nAll rights reserved.\n{bsd_variant}",
            "BSD-3-Clause",
        ),
        (BSD.replace("HOLDER OR", "\nOWNER OR"), "BSD-3-Clause"),
        (f"Copyright (c) 2020 No. Body, Inc. {' '.join(MIT.split())}", "MIT"),
        ("Copyright 2020 Nobody. Released under the MIT License.", "MIT"),
        (f"{MIT}It shall be used for good.", None),
        (MIT.replace("free of charge", "for a fee"), None),
        (MIT[:-40], None),
        *((text, None) for text in (*EDGE_CASE_TEXTS, "?!", "Copyright 2020 Nobody")),
    ]
    result_df = find_licenses(documents_of([text for text, _ in cases]))
    assert_rows_equal(
        result_df.select("doc_id", "text_license", "licenses"),
        [(i, name, [name] if name else []) for i, (_, name) in enumerate(cases)],
    )


def test_matches_whole_lines_and_paragraphs_but_not_inline_mentions(documents_of):
    texts = [
        f"All rights reserved.\n{prose(200_000, 0)}\n# Released under the MIT licence",
        f"Title\n\n{LICENSE_TEXTS['MPL-2.0']} \nCode",
        "It was not released under the MIT License.",
    ]
    assert_rows_equal(
        find_licenses(documents_of(texts)).drop("text_digest"),
        [
            (0, None, ["LicenseRef-All-Rights-Reserved", "MIT"], 2),
            (1, None, ["MPL-2.0"], 1),
            (2, None, [], 0),
        ],
    )


def generate_rewrapped_texts(text):
    paragraphs = [
        " ".join(paragraph.split()) for paragraph in re.split(r"\n\s*\n", text)
    ]
    options = {"break_long_words": False, "break_on_hyphens": False}
    yield " ".join(paragraphs)
    for width in (1, 23, 57):
        yield "\n\n".join(
            textwrap.fill(paragraph, width, **options) for paragraph in paragraphs
        )


def test_detects_long_licenses_regardless_of_line_wrapping(documents_of):
    if not SYSTEM_LICENSES_DIR.is_dir():
        pytest.skip("The system has no folder of licence texts")
    files = {name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")}
    files |= {
        f"{name}-{n}": f"{name}-{n}.0-only" for name in ("GPL", "LGPL") for n in (2, 3)
    }
    texts = {
        (SYSTEM_LICENSES_DIR / file).read_text(): name for file, name in files.items()
    }
    texts |= {MIT: "MIT", BSD: "BSD-3-Clause"}
    cases = [
        (variant, name)
        for text, name in texts.items()
        for variant in (text, *generate_rewrapped_texts(text))
    ]
    scripts = [f"#!/bin/sh\n\n{variant}\n\nexit 0" for variant, _ in cases]
    rows = sorted(
        find_licenses(
            documents_of([variant for variant, _ in cases] + scripts)
        ).collect()
    )
    assert [row.text_license for row in rows] == [name for _, name in cases] + [
        None
    ] * len(cases)
    assert all(name in row.licenses for row, (_, name) in zip(rows, cases * 2))


def test_detection_matches_brute_force_over_lines_and_paragraph_spans(
    table, documents_of
):
    def normalize(text):
        return re.sub("[^a-z]", "", text.lower()).replace("licenc", "licens")

    words = ["Licenced", "licensed", "forever!!x", "everybody"]
    rng = random.Random(0)
    license_by_text = {
        normalize(" ".join(rng.choices(words, k=n))): f"L{n}" for n in (1, 2, 3, 3, 4)
    }
    separators = [" ", ", ", "\n", "\n\n", "\n* \n\n"]
    texts = random_texts([word + sep for word in words for sep in separators], 400, 9)
    expected = []
    for doc_id, text in enumerate(texts):
        paragraphs = re.split(r"\n[* ]*\n", text)
        spans = [
            "".join(paragraphs[a:b])
            for a, b in combinations(range(len(paragraphs) + 1), 2)
        ]
        matches = {
            license_by_text.get(normalize(segment))
            for segment in (*spans, *text.split("\n"))
        } - {None}
        expected.append((doc_id, license_by_text.get(normalize(text)), sorted(matches)))
    matches = find_licenses(
        documents_of(texts),
        table(license_by_text.items(), "text string, license string"),
    )
    assert_rows_equal(matches.select("doc_id", "text_license", "licenses"), expected)


def test_handles_custom_license_texts_and_edge_case_inputs(
    spark, table, tmp_path, monkeypatch
):
    (tmp_path / "Site-1.0.txt").write_text("Use it\nas you like.")
    (tmp_path / "Blank").write_text("...")
    custom_licenses = read_license_texts(spark, str(tmp_path))
    rows = [(1, "use it as you like"), (1, "use it as you like"), (1, None), (None, "")]
    documents = table(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "'x' AS license", "'y' AS digest"
    )
    result_df = find_licenses(documents, custom_licenses)
    assert_rows_equal(result_df.select("doc_id", "licenses"), [(1, ["Site-1.0"])])
    assert find_licenses(table([], DOCUMENT_SCHEMA), custom_licenses).isEmpty()

    monkeypatch.setattr(licenses, "MAX_KNOWN_TEXTS", 1)
    with pytest.raises(ValueError, match="more than 1"):
        find_licenses(documents, custom_licenses)


def test_document_licenses_query_finds_notices_without_python_udfs(spark, data_dir):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    expected = [
        (
            doc_id,
            [name for name, notice in notices.items() if notice in text.split("\n")],
        )
        for doc_id, text in read_column_by_doc_id(data_dir, "documents", "text").items()
    ]
    result_df = queries.document_licenses(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow", "RDD"))
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)
