import pytest

from barsmith.llm.licenses import (
    LicenseScanner,
    Rule,
    scan_licenses,
    load_default_rules,
)
from barsmith.llm.queries import license_summary
from barsmith.statements import load_statement
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    documents,
    prose,
    run_corpus_sql,
    with_extra_columns,
    write_documents,
)
from tests.tables import collect_sorted_rows

SCANNER = LicenseScanner(load_default_rules())
LICENSE_NOTICES = {
    "# SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    " * under the terms of the GNU Lesser General Public\n * License as published by the Free Software Foundation;"
    " either\n * version 2.1 of the License, or (at your option) any later version.": [
        "lgpl-2.1-or-later"
    ],
    "GNU AFFERO GENERAL PUBLIC LICENSE": ["agpl"],
    "Dual licence: GPLv3 or MPL-2.0.": ["gpl-3.0", "mpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": ["cc-by-nc-sa-3.0"],
    "see https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Photo: CC BY. Text: all rights reserved.": ["cc-by", "reserved"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software": [
        "mit"
    ],
    "Redistribution and use in source and binary forms, with or without modification, are permitted.": [
        "bsd-2-clause"
    ],
    "Redistribution and use in source and binary forms, with or without modification, are permitted. No name may be"
    " used to endorse or promote products": ["bsd-3-clause"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Open Government Licence v3.0; Open Database License": ["ogl-uk-3.0", "odbl-1.0"],
    "SIL Open Font License 1.1": ["ofl-1.1"],
    "Tous droits réservés. Alle Rechte vorbehalten.": ["reserved", "reserved"],
    "Er kam mit dem Zug. An Apache helicopter, a driving licence, a gcc bypass and general public licenses.": [],
}


def get_unsuppressed_labels(scanner: LicenseScanner, text: str) -> list[str]:
    return [
        label for _, label, *_, suppressed in scanner.scan(text)[1] if not suppressed
    ]


@pytest.mark.parametrize("notice", LICENSE_NOTICES)
def test_assigns_most_specific_license_label(notice):
    assert get_unsuppressed_labels(SCANNER, notice) == LICENSE_NOTICES[notice]


def test_keyword_prefilter_does_not_change_results():
    unfiltered_scanner = LicenseScanner(
        [rule._replace(keywords=("",)) for rule in load_default_rules()]
    )
    text = " . ".join(LICENSE_NOTICES)
    assert SCANNER.scan(text) == unfiltered_scanner.scan(text)


def test_loads_over_250_uniquely_named_rules():
    names = [rule.name for rule in load_default_rules()]
    assert len(set(names)) == len(names) > 250


def test_resolves_overlaps_by_containment_then_priority_then_rule_order():
    priorities = {"a b c": 1, "b": 9, "d e": 1, "e f": 2, "f g": 1, "i j": 1, "h i": 1}
    scanner = LicenseScanner(
        [
            Rule(phrase, phrase, priority, (phrase,), phrase)
            for phrase, priority in priorities.items()
        ]
    )
    assert get_unsuppressed_labels(scanner, "a b c d e f g h i j b") == [
        "a b c",
        "e f",
        "i j",
        "b",
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "cc-by"),
        (1, None),
        (2, ""),
        (3, "é CC_BY"),
        (3, "é CC_BY"),
        (4, prose(200_000, 1) + " cc by"),
    ]
    scanned_df = scan_licenses(
        with_extra_columns(documents(spark, rows), "n_words", "label")
    )
    assert collect_sorted_rows(
        scanned_df, "doc_id", "n_words", "detections.start_word", "label"
    ) == [
        (None, 2, [0], "extra"),
        (1, 0, [], "extra"),
        (2, 0, [], "extra"),
        (3, 3, [1], "extra"),
        (3, 3, [1], "extra"),
        (4, 200_002, [200_000], "extra"),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_summary_includes_base_phrases_of_suppressed_matches(spark, tmp_path):
    data_dir = write_documents(
        tmp_path,
        [(1, "© CC BY-NC 4.0, all rights reserved"), (2, None), (3, "cc\xa0by")],
    )
    assert collect_sorted_rows(license_summary(spark, data_dir)) == [
        (1, 9, 2, 1, 6, "cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved", 0.85),
        (2, 0, 0, None, None, "", "", 0.0),
        (3, 1, 0, None, None, "", "", 0.0),
    ]


def test_job_matches_reference_sql(spark, market):
    expected = run_corpus_sql(market, load_statement("license_phrases"))
    assert_same_rows(license_summary(spark, market).drop("labels", "score"), expected)
