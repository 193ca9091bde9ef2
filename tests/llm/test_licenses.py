from __future__ import annotations

import textwrap

import pytest

from tests.llm.corpus import create_documents_df
from tests.support import assert_same_rows
from tillhouse.llm import jobs
from tillhouse.llm.license_texts import ALL_RIGHTS_RESERVED, TEXTS
from tillhouse.llm.licenses import (
    built_in_licenses,
    license_digests,
    read_licenses,
    scan_licenses,
)

# The copyright holders and the custom license below are fictional test data.
CASES = [
    (
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Nobody Ltd\n\n{TEXTS['MIT']}\n",
        "MIT",
        "text",
    ),
    (
        textwrap.indent(
            f"© Nobody\r\n{textwrap.fill(TEXTS['MIT'].upper(), 40)}", " * "
        ),
        "MIT",
        "text",
    ),
    (
        TEXTS["MIT"]
        .replace("sublicense", "sub-licence")
        .replace(" and this", " & this"),
        "MIT",
        "text",
    ),
    (
        f"Copyright 2031 Nobody\nAll rights reserved.\n{TEXTS['BSD-3-Clause']}",
        "BSD-3-Clause",
        "text",
    ),
    (TEXTS["BSD-2-Clause"].replace(" HOLDER OR", "\nOWNER OR"), "BSD-2-Clause", "text"),
    (
        f"{textwrap.indent(TEXTS['Apache-2.0'], '# ')}\n#\n# a web address\n\nprint(1)",
        "Apache-2.0",
        "paragraph",
    ),
    ("Some prose.\nLicenced under CC BY-NC 4.0\nMore prose.", "CC-BY-NC-4.0", "line"),
    (
        "Prose.\n// SPDX-License-Identifier: MPL-2.0\nAll rights reserved.",
        ALL_RIGHTS_RESERVED,
        "line",
    ),
    (TEXTS["MIT"].replace("free of charge", "for a charge"), None, None),
    ("Prose.\nNot released under the MIT License.", None, None),
    ("Copyright 2031 Nobody", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.fixture(scope="module")
def digests(spark):
    return license_digests(built_in_licenses(spark))


def test_matching_ignores_only_immaterial_differences(spark, digests):
    rows = (
        scan_licenses(create_documents_df(spark, [case[0] for case in CASES]), digests)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.license, row.scope) for row in rows] == [case[1:] for case in CASES]
    assert (
        rows[7].licenses == [ALL_RIGHTS_RESERVED, "MPL-2.0"] and rows[-1].licenses == []
    )
    assert rows[1].digest == rows[2].digest != rows[8].digest


def test_reads_licenses_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(
        "Copyright <year> <owner>\nUse it in favour of any organisation."
    )
    (tmp_path / "Blank.txt").write_text("Copyright <year> <owner>")
    docs = create_documents_df(
        spark, ["Copyright 2031 Nobody\nUSE IT, in favor\nof any organization", ""]
    )
    result = scan_licenses(docs, license_digests(read_licenses(spark, str(tmp_path))))
    assert_same_rows(result.select("doc_id", "license"), [(0, "House-1.0"), (1, None)])


def test_detects_all_standalone_notice_lines(spark, medium):
    notice_pattern = r"(?m)^((This work is licensed|Licensed|Released) under [^.]*[.0-9]*|All rights reserved\.)$"
    docs = jobs.read_documents(spark, medium)
    result = jobs.find_licenses(spark, medium).join(docs, "doc_id")
    notice_licenses = (
        result.filter(docs.text.rlike(notice_pattern)).select("license").collect()
    )
    assert len(set(notice_licenses)) == 5 and (None,) not in notice_licenses
    assert (
        result.filter("license IS NOT NULL")
        .filter(~docs.text.rlike("(?i)licen|reserved"))
        .isEmpty()
    )
