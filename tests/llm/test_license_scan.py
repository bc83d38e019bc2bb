"""License rules on notices as they are written, and the fixed phrases by brute force."""

from __future__ import annotations

import random
import re

import pytest

from shopvigil.llm.license_scan import BASE_PHRASES, FAMILIES, family_rules, scan_licenses

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "GNU GENERAL PUBLIC LICENSE as published by the Free Software Foundation; either version 2 of the License, "
    "or (at your option) any later version.": "gpl,gpl-2.0-or-later",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1-or-later",
    "under GPLv3, not GPL": "gpl,gpl-3.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": "cc-by-nc-sa-3.0",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "Mozilla Public Licence 1.1": "mpl-1.1",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
    "3-clause BSD; BSD 2-Clause": "bsd-2-clause,bsd-3-clause",
    "The end of 2.0 in general, public opinion on apachedom, mit Lizenz": "",
    "GNUé General Public License": "",
}


def test_notices(spark):
    docs = spark.createDataFrame([(text, "clash") for text in NOTICES], "text string, labels string")
    got = {r.text: ",".join(r.labels) for r in scan_licenses(docs).collect()}
    assert got == NOTICES


def test_inner_and_less_certain_detections_go(spark):
    text = "x GNU Lesser General Public License 2.1 y"
    row = scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert [(d["at"], d["end"], d.label) for d in row.detections] == [(1, 8, "lgpl-2.1")] and row.score == 1


def _base(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = sorted((i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
                   if words[i:i + len(phrase.split())] == phrase.split())
    return (len(words), len(found), found[0][0] if found else None, found[-1][0] if found else None,
            sorted({label for _, label in found}))


def test_fixed_phrases_equal_brute_force(spark):
    rng = random.Random(2)
    pieces = ["GNU", "general", "Public", "license", "Apache", "mit", "CC", "by", "é", "K", "0", "cc by", "MIT License",
              "gnu general public license", "apache license", "licence"]
    gaps = [" ", "-", "\n", ". ", "_", ""]
    texts = ["".join(rng.choice(pieces) + rng.choice(gaps) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " \n", "mit license " * 3000, texts[0]]
    got = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    rows = {r.doc_id: r for r in got.collect()}
    for i, text in enumerate(texts):
        row = rows[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == _base(text), text
        assert set(row.base_labels) <= set(row.labels) and 0 <= row.score <= 1
        assert row.labels == sorted(set(row.labels))
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("family", FAMILIES, ids=lambda f: f.label)
def test_each_rule_fits_its_own_name(family):
    """Every plain name with a version is matched by the rule of that version first."""
    for name in (n for n in family.names if re.fullmatch("[a-z0-9 ]+", n)):
        for version in family.versions or ("",):
            text = f"{name} {version.replace('.', ' ')}".strip()
            label = next(r.label for r in family_rules(family) if re.search(r.pattern, text))
            assert label == (f"{family.label}-{version}" if version else family.label)
