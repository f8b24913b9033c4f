"""Tests for license detection on hand-written notices with fictional holders and years."""

import random
import re
import textwrap

import pytest

from pageworth.llm import queries
from pageworth.llm.corpus import read_table
from pageworth.llm.license_rules import CATEGORIES, RULES, SENTENCES, Rule, Sentence
from pageworth.llm.licenses import with_licenses
from tests.compare import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents_from_rows,
    make_documents,
    get_executed_plan,
    make_sentence,
    with_extra_columns,
)

BSD_GRANT = """/* Copyright (c) 2001 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or
 * without modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = " * 2. Redistributions in binary form must\n * reproduce the above copyright notice.\n"
BSD_NAME = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy:\n\n"
)
MIT_NOTICE = (
    "The above notice and this permission notice shall be included in all copies."
)

NOTICES = {
    "Released under the MIT License.": ["MIT"],
    "intro\nRELEASED  under the\n# mit LICENCE": ["MIT"],
    "License: MIT": ["MIT"],
    MIT_GRANT + MIT_NOTICE: ["MIT"],
    MIT_GRANT + 'It is provided "as is", without warranty of any kind.': ["MIT-0"],
    f"{MIT_NOTICE} {MIT_GRANT}": [],
    f"{MIT_GRANT}Cats sleep a lot. {MIT_NOTICE}": [],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY: ["BSD-2-Clause"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NAME: ["BSD-3-Clause"],
    BSD_GRANT + BSD_BINARY + BSD_SOURCE: ["All-Rights-Reserved"],
    'Licensed under the Apache License, Version 2.0 (the "License"); go on.': [
        "Apache-2.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "You can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation; either version 2 of the License, or (at your "
    "option) any later version.": ["GPL-2.0-or-later"],
    "Distributed under the GNU Lesser General Public License v2.1.": ["LGPL-2.1"],
    "Released under GPLv2": ["GPL-2.0"],
    "Released under the GPL.": ["GPL"],
    "This code is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: AGPL-3.0-or-later\n// SPDX-License-Identifier: ISC": [
        "AGPL-3.0-or-later",
        "ISC",
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY-NC-SA.": ["CC-BY-NC-SA"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.": [
        "CC-BY-SA-3.0"
    ],
    "Licensed under CC BY 4.0. Licensed under CC BY 4.0.": ["CC-BY-4.0"],
    "This text is dedicated to the public domain.": ["Public-Domain"],
    "Tous droits réservés.": ["All-Rights-Reserved"],
    "All rights reserved. Released under the MIT License.": ["MIT"],
    "Licensed under terms of our own.": ["Unknown"],
    "This is not released under the MIT License.": [],
    "She studied at MIT and has a driving licence. Released under Mitchell.": [],
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": ["MIT", "GPL-3.0"],
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR MIT-0 */ int and x;": [
        "GPL-2.0-or-later",
        "MIT-0",
    ],
    "SPDX-License-Identifier: MIT OR LicenseRef-Ours": ["MIT", "Unknown"],
    "SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-License": ["Unknown"],
    "SPDX-License-Identifier: Apache-2.0 WITH Commons-Clause": [
        "Apache-2.0",
        "Non-Commercial",
    ],
    "This work has not been placed in the public domain.": [],
    "This file isn't licensed under the MIT License.": [],
    "No part of it is released under CC BY 4.0, all rights reserved": [
        "All-Rights-Reserved"
    ],
    "It is no longer available under the MIT License, but under the GPL.": ["GPL"],
    "Licensed under the GPL, not the MIT License.": ["GPL"],
    "Licensed under the MIT License, not under the GPL.": ["MIT"],
    "Released under MIT, except for lib/, which is under the LGPL v3.": [
        "MIT",
        "LGPL-3.0",
    ],
    "Dual licensed under MIT/Apache-2.0 or, at your option, the GPL 2.": [
        *("MIT", "Apache-2.0", "GPL-2.0")
    ],
    "Released under the MIT License and the Example Source License.": [
        "MIT",
        "Unknown",
    ],
    "Released under the MIT License, for non-commercial use only.": [
        "MIT",
        "Non-Commercial",
    ],
    "Released under the GNU Affero General Public License.": ["AGPL"],
    "Released under the LGPL.": ["LGPL"],
    "This library is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU Library General Public License as published by the Free Software Foundation; either "
    "version 2 of the License, or (at your option) any later version.": [
        "LGPL-2.0-or-later"
    ],
    "Software distributed under the License is distributed as is.": [],
    "Copyright 2020 Example, distributed under the Business Source License 1.1": [
        "Unknown"
    ],
    "Released under the SSPL.": ["Unknown"],
    "License: Proprietary": ["Proprietary"],
    '{"name": "example", "license": "Homegrown"}': ["Unknown"],
    "Code licence: GPLv3+": ["GPL-3.0-or-later"],
    "The server is AGPL-licensed.": ["AGPL"],
    "Photo: CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
    "Please put me in cc by Friday.": [],
}

# License names and sentences the reference matcher recognizes, each keyed by a unique phrase.
LICENSE_NAMES = {
    "MIT License": "MIT",
    "Apache License, Version 2.0": "Apache-2.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "GNU Affero General Public License": "AGPL",
    "LGPL v2.1 or later": "LGPL-2.1-or-later",
    "CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
    "Unlicense": "Unlicense",
}
LICENSE_PHRASES = {
    "All rights reserved": "rights_reserved",
    "Redistribution and use in source and binary forms, with or without change": "bsd:grant",
    "Redistributions of source code must retain the above copyright notice": "bsd:source",
    "Redistributions in binary form must reproduce the above copyright notice": "bsd:binary",
    "No name may be used to endorse or promote products derived from this": "bsd:endorsement",
    "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit:grant",
    "This permission notice shall be included in all copies": "mit:notice",
    "It comes without any warranty": "no_warranty",
    "placed in the public domain": "dedication",
}


def plain_matcher(text: str) -> list[str]:
    """Detect licenses by phrase lookup, as a reference independent of the scanner's regexes."""

    def normalize(raw: str) -> str:
        cleaned = "".join(char if char.isalnum() else " " for char in raw.lower())
        return f" {' '.join(cleaned.split())} "

    tags = []
    for sentence in map(normalize, " ".join(text.split()).split(". ")):
        names = sorted(
            (sentence.find(normalize(phrase)), name)
            for phrase, name in LICENSE_NAMES.items()
        )
        grant_tags = [f"grant:{name}" for position, name in names if position >= 0]
        phrase_tags = [
            name
            for phrase, name in LICENSE_PHRASES.items()
            if normalize(phrase) in sentence
        ]
        is_negated = any(
            word in sentence for word in (" not ", " never ", " no longer ", " isn t ")
        )
        tags += ["denial"] if is_negated else grant_tags or phrase_tags or ["other"]
    for rule in RULES:
        for start in range(len(tags)):
            end = start
            for step in rule.sequence.split():
                if tags[end : end + 1] == [step.removesuffix("?")]:
                    end += 1
                elif not step.endswith("?"):
                    break
            else:
                tags[start:end] = [rule] * (end - start)
    return list(dict.fromkeys(rule.license for rule in tags if isinstance(rule, Rule)))


def random_notice(rng: random.Random) -> str:
    def sample_sentences() -> list[str]:
        verb = rng.choice(
            ["is"] * 4 + ["is not", "isn't", "has never been", "is no longer"]
        )
        grant = rng.choice(
            ["licensed under", "released under the terms of", "subject to"]
        )
        names = rng.sample(list(LICENSE_NAMES), rng.randint(1, 3))
        joined_names = rng.choice([" and the ", " or the ", ", "]).join(names)
        start = rng.randrange(8)
        phrases = list(LICENSE_PHRASES)[start : rng.randrange(start, 8) + 1]
        grants = [
            f"This {verb} {grant} the {joined_names}",
            f"It {verb} placed in the public domain",
        ]
        return rng.choice(
            [
                phrases,
                phrases,
                rng.sample(phrases, len(phrases)),
                grants[:1],
                grants,
                ["Cats nap"],
            ]
        )

    text = (
        ". ".join(
            sentence
            for _ in range(rng.randint(1, 4))
            for sentence in sample_sentences()
        )
        + "."
    )
    wrapped = textwrap.wrap(rng.choice([text, text.upper()]), rng.randrange(20, 90))
    return "\n".join(rng.choice(["", "# ", " * ", "// "]) + line for line in wrapped)


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in with_licenses(make_documents(spark, list(NOTICES))).collect()
    }


@pytest.mark.parametrize("notice", NOTICES, ids=range(len(NOTICES)))
def test_detects_licenses_in_notices(scanned, notice):
    assert scanned[notice].licenses == NOTICES[notice]


def test_shuffled_wrapped_and_negated_notices_match_reference(spark):
    texts = [random_notice(random.Random(seed)) for seed in range(800)]
    expected = dict(enumerate(map(plain_matcher, texts)))
    result = with_licenses(make_documents(spark, texts)).select("doc_id", "licenses")
    assert dict(result.collect()) == expected
    assert len({name for names in expected.values() for name in names}) > 10


def test_sentences_are_listed_in_order(scanned):
    assert scanned[BSD_GRANT + BSD_SOURCE + BSD_BINARY].license_sentences == [
        *("copyright", "rights_reserved", "bsd:grant", "bsd:source", "bsd:binary")
    ]


def test_selects_most_restrictive_license_even_at_end_of_long_text(spark):
    long_text = f"Released under the MIT License. {make_sentence(1, 200_000)}\nLicensed under CC BY-NC 4.0."
    tied_text = "Released under the MIT License. Licensed under Apache 2.0."
    result = with_licenses(make_documents(spark, [long_text, tied_text]))
    assert collect_sorted_rows(
        result.select("doc_id", "license", "license_category", "licenses")
    ) == [
        (0, "CC-BY-NC-4.0", "restricted", ["MIT", "CC-BY-NC-4.0"]),
        (1, "Apache-2.0", "permissive", ["MIT", "Apache-2.0"]),
    ]


def test_handles_edge_case_texts_duplicates_column_collisions_and_empty_input(spark):
    rows = [
        *((1, text) for text in EDGE_CASE_TEXTS),
        *[(None, "All rights reserved.")] * 2,
    ]
    docs = with_extra_columns(documents_from_rows(spark, rows), "license", "record")
    assert collect_sorted_rows(
        with_licenses(docs).select("license", "licenses", "record")
    ) == [
        *[("All-Rights-Reserved", ["All-Rights-Reserved"], "mine")] * 2,
        *[(None, [], "mine")] * len(EDGE_CASE_TEXTS),
    ]
    assert with_licenses(docs.limit(0)).collect() == []


def test_supports_custom_rules(spark):
    sentences = [Sentence("ask", "ask the baker"), Sentence("share", "share the cake")]
    rules = [Rule("Cake", "copyleft", "ask? share")]
    docs = make_documents(spark, ["Ask the baker! Share the cake.", "Ask the baker."])
    result = with_licenses(docs, rules, sentences, keywords=["ake"])
    assert collect_sorted_rows(result.select("doc_id", "license")) == [
        (0, "Cake"),
        (1, None),
    ]


def test_rules_reference_only_known_sentences_and_categories():
    sentence_ids = {sentence.identifier for sentence in SENTENCES}
    for rule in RULES:
        assert rule.category in CATEGORIES
        assert {
            step.removesuffix("?") for step in rule.sequence.split()
        } <= sentence_ids


def test_query_matches_substring_search_without_shuffle_or_python_udfs(spark, site):
    phrases = {
        "Apache License": "Apache-2.0",
        "All rights reserved": "All-Rights-Reserved",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public License": "GPL-3.0",
        "MIT License": "MIT",
    }
    result = queries.document_licenses(spark, site)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(result))
    assert collect_sorted_rows(
        result.select("doc_id", "licenses")
    ) == collect_sorted_rows(
        (row.doc_id, [name for phrase, name in phrases.items() if phrase in row.text])
        for row in read_table(spark, site, "documents").collect()
    )
