import math

import pytest

from tests.llm.corpus import apply_random_edits, make_df, random_text
from wellcycle.llm.license_templates import TEMPLATES, LicenseTemplate
from wellcycle.llm.licenses import ROWS_PER_BAND, choose_banding, scan_licenses


def shingles(text):
    tokens = text.split()
    return list(zip(tokens, tokens[1:], tokens[2:]))


def best_containment(text, template):
    text_shingles = shingles(text)
    template_shingles = shingles(template)
    overlaps = (
        len(set(text_shingles[i : i + len(template_shingles)]) & set(template_shingles))
        for i in range(len(text_shingles) + 1)
    )
    return max(overlaps) / len(set(template_shingles))


def test_edited_notice_detection_matches_brute_force(spark):
    templates = [
        LicenseTemplate(f"L{size}", "permissive", random_text(size, size, "de"))
        for size in (3, 4, 7, 12, 19, 33, 70, 150)
    ]
    texts = []
    for seed in range(400):
        template_text = templates[seed % 8].text
        notice = apply_random_edits(f"{template_text} a b c d e f g h", seed % 5, seed)
        texts.append(
            f"{random_text(seed % 41, seed)} {notice} {random_text(seed % 3 * 20, -seed)}"
        )
    scores = [
        (doc_id, template.license, best_containment(text, template.text))
        for doc_id, text in enumerate(texts)
        for template in templates
    ]
    expected = [score for score in scores if score[2] >= 0.8]
    results = scan_licenses(make_df(spark, list(enumerate(texts))), templates).collect()
    assert (
        sorted(
            (row.doc_id, hit.license, hit.containment)
            for row in results
            for hit in row.notices
        )
        == expected
    )
    assert sum(score < 1 for *_, score in expected) > 50


def test_each_template_outranks_similar_templates(spark):
    comments = [
        template.text.upper().replace(" ", "\n * ", 2) for template in TEMPLATES
    ]
    texts = [
        f"{random_text(i, i)}\n * {comment}." for i, comment in enumerate(comments)
    ]
    results = sorted(scan_licenses(make_df(spark, list(enumerate(texts)))).collect())
    actual = [
        [(hit.license, hit.containment, hit.first_word) for hit in row.notices]
        for row in results
    ]
    assert actual == [
        [(template.license, 1.0, i)] for i, template in enumerate(TEMPLATES)
    ]


def test_handles_edge_case_rows_and_distant_notices(spark):
    long_text = f"Released under the “MIT License”. {random_text(200_000, 0)} All rights reserved. All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, "reserved"),
        (5, long_text),
        (None, "CC BY 4.0"),
        (2, ""),
    ]
    results = scan_licenses(make_df(spark, rows).coalesce(1)).collect()
    assert [row.license for row in results] == [None] * 4 + ["MIT", "CC-BY-4.0", None]
    assert [hit[3:] for hit in results[4].notices] == [
        (1, 5),
        (200_005, 200_008),
        (200_008, 200_011),
    ]


def test_identifies_common_notices_and_picks_most_restrictive_license(spark):
    # The copyright holder is fictional.
    copyright_notice = "Copyright (c) 2020 Example Org. All rights reserved."
    conditions = "with or without\nmodification, are permitted provided that the following conditions are met:"
    expected = {
        f"{copyright_notice}\n\nRedistribution and use in source and binary forms, {conditions}": (
            "BSD",
            "permissive",
        ),
        copyright_notice: ("All-Rights-Reserved", "restricted"),
        "Licensed under the GNU General Public License, version 1.": (
            "GPL-1.0",
            "copyleft",
        ),
        "Licensed under the GNU General Public License, version 7.": (None, None),
        "Licensed under the Apache License, Version 2.5": (None, None),
        "// SPDX-License-Identifier: GPL-3.0-only": ("GPL-3.0", "copyleft"),
        "/* SPDX-License-Identifier: BSD-3-Clause */": ("BSD-3-Clause", "permissive"),
        "Photo: CC BY-NC 2.0": ("CC-BY-NC-2.0", "restricted"),
        "Code under the MIT License, pictures CC BY-ND 4.0.": (
            "CC-BY-ND-4.0",
            "restricted",
        ),
    }
    results = sorted(scan_licenses(make_df(spark, list(enumerate(expected)))).collect())
    assert [(row.license, row.category) for row in results] == list(expected.values())


def test_detects_notice_whose_template_was_outranked_at_earlier_offset(spark):
    gpl_phrase = "under the GNU General Public License, version"
    texts = [
        f"licensed {gpl_phrase} 3 {random_text(gap, gap)} distributed {gpl_phrase} 2"
        for gap in (0, 1, 50)
    ]
    for row in scan_licenses(make_df(spark, list(enumerate(texts)))).collect():
        assert [(hit.license, hit.containment) for hit in row.notices] == [
            ("GPL-3.0", 1.0),
            ("GPL-2.0", 6 / 7),
        ]


def test_reports_every_occurrence_of_repeated_notice(spark):
    texts = [" ".join([template.text] * 5) for template in TEMPLATES]
    results = sorted(scan_licenses(make_df(spark, list(enumerate(texts)))).collect())
    actual = [
        [(hit.license, hit.containment) for hit in row.notices] for row in results
    ]
    assert actual == [[(template.license, 1.0)] * 5 for template in TEMPLATES]


def test_lsh_banding_meets_false_negative_bound():
    for length in range(1, 500):
        min_overlap = math.ceil(0.8 * length)
        stride, n_blocks, n_bands = choose_banding(length, length, min_overlap, 1e-4)
        assert stride * n_blocks >= length + stride - 1
        assert (
            1
            - (min_overlap / (stride * n_blocks + length - min_overlap))
            ** ROWS_PER_BAND
        ) ** n_bands <= 1e-4


def test_rejects_template_shorter_than_shingle(spark):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(
            make_df(spark, []), [LicenseTemplate("X", "permissive", "two words")]
        )
