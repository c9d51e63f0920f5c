"""Tests for the license classifier on notices not seen in training. All authors in the notices are fictional."""

from __future__ import annotations

import pytest

from mostrador.llm.license_scan import fit_license_model, scan_licenses
from mostrador.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_udfs,
    collect_sorted_by_id,
    column,
    documents,
    generate_text,
    read_texts,
    with_edge_cases,
)
from tests.support import get_physical_plan

UNSEEN_LICENSE_NOTICES = {
    "Copyright 2021 Acme. This library is offered under the MIT licence, have fun.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");\n'
    "# you may not use this file otherwise": "Apache",
    "You may copy the game under the terms of the GNU General Public License, version 2 or later.": "GPL",
    "The bindings fall under the GNU Lesser General Public License.": "LGPL",
    "Our server comes under the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Redistribution and use in source and binary forms, with or\n"
    "without modification, are permitted provided that": "BSD",
    "Photo by A. Nobody, shared under CC BY 2.0": "CC-BY",
    "Articles are shared under a Creative Commons Attribution-ShareAlike licence.": "CC-BY-SA",
    "Slides (c) 2020, under CC BY-NC-SA 4.0": "CC-BY-NC",
    "© 1999 Acme Corporation. ALL RIGHTS RESERVED": "proprietary",
    "The data set is shared under CC0.": "public-domain",
    "Sie kommt mit dem Zug.": "unknown",
    "My fishing license expired, and the general public knows.": "unknown",
    "Licensed under the Eclipse Public License, version 2.0.": "unknown",
    "The prisoner was released under supervision.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(seed, 40)}.\nReleased under the MIT License."
        for seed in range(100)
    ]
    return fit_license_model(with_edge_cases(documents(spark, texts + EDGE_CASE_TEXTS)))


def test_classifies_unseen_notices_without_false_positives(spark, model):
    scanned_df = scan_licenses(documents(spark, UNSEEN_LICENSE_NOTICES), model)

    assert (
        dict(zip(UNSEEN_LICENSE_NOTICES, column(scanned_df, "license")))
        == UNSEEN_LICENSE_NOTICES
    )
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert_no_udfs(scanned_df)


def test_classifies_each_paragraph_and_confirms_only_template_matches(spark, model):
    text = f"{generate_text(0, 20_000)} Released under the MIT License.\n{generate_text(1, 9)}\n\nAll rights reserved.\nGNU GPL GPLv3"

    (row,) = collect_sorted_by_id(scan_licenses(documents(spark, [text]), model))

    actual = [
        (notice["paragraph"], notice["family"], notice["confirmed"])
        for notice in row["notices"]
    ]
    assert actual == [(0, "MIT", True), (2, "proprietary", True), (3, "GPL", False)]
    assert row["licenses"] == ["MIT", "proprietary"]
    assert all(0.8 < notice["probability"] < 1 for notice in row["notices"][:2])


def test_scan_licenses_handles_edge_case_rows(spark, model):
    rows = collect_sorted_by_id(
        scan_licenses(
            with_edge_cases(
                documents(spark, ["Licensed under the MIT License.", *EDGE_CASE_TEXTS])
            ),
            model,
        )
    )

    assert [row["license"] for row in rows] == ["MIT"] * 2 + ["unknown"] * len(
        EDGE_CASE_TEXTS
    ) + ["MIT"]
    assert all(row["notices"] == row["licenses"] == [] for row in rows[2:-1])


def test_license_findings_query_matches_notices_in_sample(spark, larger_dir):
    markers_by_family = {
        "Apache": "Apache L",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU Gen",
        "MIT": "MIT Lic",
        "proprietary": "All rights",
    }

    assert column(license_findings(spark, larger_dir), "licenses") == [
        [family for family, marker in markers_by_family.items() if marker in text]
        for text in read_texts(larger_dir)
    ]
