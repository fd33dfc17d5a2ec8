"""Test license detection on synthetic notices and prose that the model was not trained on."""

from __future__ import annotations

import re

import pytest

from orderlift.llm import queries
from orderlift.llm.license_templates import TEMPLATES
from orderlift.llm.licenses import scan_licenses, train_license_model
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.llm.samples import prose
from tests.support import get_physical_plan

LICENSES_BY_NOTICE = {
    "This project is made available under the MIT licence.": "MIT",
    "// SPDX-License-Identifier: MIT": "MIT",
    " * Permission is hereby granted, free of charge, to any\n * person obtaining a copy of this"
    "\n * software and associated documentation files (the Software)": "MIT",
    "Our code comes with the Apache License 2.0, see NOTICE.": "Apache",
    "Use of this source code is governed by a BSD-style license.": "BSD",
    "You may share it under the GNU General Public License v2 or later.": "GPL",
    "Covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server falls under the GNU AFFERO GENERAL PUBLIC LICENSE.": "AGPL",
    "Subject to the Mozilla Public License 1.1.": "MPL",
    "Photo by a neighbour, CC BY 4.0.": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "CC-BY-SA",
    "Slides: CC BY-NC-SA 3.0.": "CC-BY-NC",
    "These tables are hereby released into the public domain.": "public-domain",
    "© 2020 Example Ltd. All Rights Reserved.": "proprietary",
}
NON_NOTICE_TEXTS = [
    "Released under the Quuxware License.",
    "Licensed under the Example Public License, version 3.",
    "She lost her license, and the general public was told.",
    "Apache helicopters were released from the base.",
    "Er kommt mit dem Zug und mit der Bahn.",
    "We reserved all tables by the window.",
]
STANDARD_LINES = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "GNU General Public": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return train_license_model(queries.read_table(spark, small_dir))


def test_detects_unseen_notices_without_false_positives(spark, model):
    standalone = {
        text: [family] for text, family in LICENSES_BY_NOTICE.items()
    } | dict.fromkeys(NON_NOTICE_TEXTS, [])
    embedded = {
        f"{prose(1, 40)} {text} {prose(2, 40)}": families
        for text, families in standalone.items()
    }
    expected = standalone | embedded
    scanned = scan_licenses(
        samples.create_documents_df(spark, enumerate(expected)), model
    ).collect()
    assert {row.text: row.licenses for row in scanned} == expected


def test_detects_all_license_families_in_paragraph(spark, model):
    spdx_tags = "\n".join(
        f"SPDX-License-Identifier: {x}" for x in ("MIT", "Apache-2.0", "GPL-2.0")
    )
    expected = {
        "Licensed under the MIT License or the Apache License.": ["Apache", "MIT"],
        "Use it under the GNU GPL or the GNU LGPL.": ["GPL", "LGPL"],
        spdx_tags: ["Apache", "GPL", "MIT"],
        "GNU Affero and General Public or Affero General, or the MIT License.": ["MIT"],
    }
    scanned = scan_licenses(
        samples.create_documents_df(spark, enumerate(expected)), model
    ).collect()
    assert {row.text: row.licenses for row in scanned} == expected


def test_notice_does_not_match_similarly_worded_families(spark, model):
    expected = {text: [family] for family, texts in TEMPLATES.items() for text in texts}
    scanned = scan_licenses(
        samples.create_documents_df(spark, enumerate(expected)), model
    ).collect()
    assert {row.text: row.licenses for row in scanned} == expected


def test_probabilities_separate_notices_from_other_text(spark, model):
    texts = [*LICENSES_BY_NOTICE, *NON_NOTICE_TEXTS, *map(prose, range(20))]
    scanned = scan_licenses(
        samples.create_documents_df(spark, enumerate(texts)), model, min_probability=0
    )
    squared_errors = [
        (finding.probability - (finding.family == LICENSES_BY_NOTICE.get(row.text)))
        ** 2
        for row in scanned.collect()
        for finding in row.findings
    ]
    assert len(squared_errors) == len(texts)
    assert sum(squared_errors) / len(squared_errors) < 0.05


def test_template_matching_overrides_model_prediction(spark, model):
    text = f"{prose(1)}\nGNU Affero and General Public or Affero General.\nAll rights reserved."
    row = scan_licenses(samples.create_documents_df(spark, [(1, text)]), model).first()
    assert [(x.paragraph, x.family, x.confirmed) for x in row.findings] == [
        (1, "AGPL", False),
        (2, "proprietary", True),
    ]
    assert row.licenses == ["proprietary"]


def test_edge_case_rows_have_no_findings(spark, model):
    docs = samples.with_conflicting_columns(
        samples.create_documents_df(spark, samples.EDGE_CASE_ROWS), "findings"
    )
    scanned = scan_licenses(docs, model).collect()
    samples.assert_columns_preserved(scanned)
    assert [(row.licenses, row.findings) for row in scanned] == [([], [])] * len(
        samples.EDGE_CASE_ROWS
    )


def test_scans_standard_corpus_without_shuffles_or_udfs(spark, data_dir):
    scanned = queries.license_scan(spark, data_dir)
    assert not re.search("Exchange|Python|Arrow|UDF", get_physical_plan(scanned))
    expected = [
        (
            row.doc_id,
            sorted(
                family for line, family in STANDARD_LINES.items() if line in row.text
            ),
        )
        for row in queries.read_table(spark, data_dir).collect()
    ]
    assert_same_rows(scanned.select("doc_id", "licenses"), expected)
