"""Licence notices and their inheritance along paths."""

from __future__ import annotations

from tillroll.llm.licenses import TEMPLATES, scan_licenses

APACHE, GPL = TEMPLATES["Apache-2.0"][0], TEMPLATES["GPL-3.0"][0]


def test_notices_and_inheritance(spark):
    rows = [
        ("LICENSE", f"top\n{APACHE}"), ("a.py", "code"), ("lib/b.py", None), ("lib/deep/COPYING.txt", GPL), ("lib/deep/er/c.py", ""),
        ("lib/deep/d.py", f"# {TEMPLATES['MIT'][0]}\ncode"), ("lib/deeper/e.py", "we may license or license not that invented thing"), (None, "text"),
        ("lib/deep/license-b", GPL.replace("3", "2")), ("a.py", "code"),
    ]
    result = scan_licenses(spark.createDataFrame([(p, t, 0) for p, t in rows], "path string, text string, license int")).collect()
    assert len(result) == len(rows)
    found = {r.path: (r.license, r.origin) for r in result}
    assert found["a.py"] == found["lib/b.py"] == found["lib/deeper/e.py"] == ("Apache-2.0", "LICENSE")
    assert found["lib/deep/er/c.py"] == ("GPL-3.0", "lib/deep/COPYING.txt")
    assert found["lib/deep/d.py"] == ("MIT", "lib/deep/d.py") and found["lib/deep/license-b"][0] == "GPL-2.0"
    assert found[None] == (None, None)


def test_every_template_finds_itself(spark):
    rows = [(f"{name}/{k}", f"Some made-up words before.\n{text}\nAnd others after.") for name, texts in TEMPLATES.items() for k, text in enumerate(texts)]
    assert all(r.path.startswith(f"{r.license}/") for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect())


def test_other_words_beside_a_notice(spark):
    """Invented files with a notice in the middle of a line, and many with ordinary words."""
    before, after = "Copyright 2021 The Example Authors. All rights reserved.", "See the LICENSE file for details."
    rows = [(f"{name}/{k}", f"{before} {text} {after} {'more made up words ' * 50}") for name, texts in TEMPLATES.items() for k, text in enumerate(texts)]
    rows += [(f"none/{k}", f"the made up words of file n{k}, under no license at all") for k in range(300)]
    for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect():
        assert r.license == (None if r.path.startswith("none/") else r.path.split("/")[0]), r


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
