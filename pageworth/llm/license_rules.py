"""Legal keywords, sentence patterns and matching rules for license detection.

Sentence patterns are matched against normalized sentences, which contain only lowercase words and
numbers separated by single spaces: "Licence, v2.0" becomes "license v2 0". Compound sentences are
first rewritten as simple clauses delimited by `CLAUSE_END`.

Ambiguous text resolves to the more restrictive interpretation.
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")

# Prefilter: a sentence is scanned only if it contains one of these word stems.
KEYWORDS = (
    "acknowledg,cc by,cc-by,cc0,commercial,commons,copyright,covered,domain,endorse,governed,liab,"
    "licen,permission,redistribut,reserv,réservés,subject,under,vorbehalten,warrant"
).split(",")

CLAUSE_END = "|"


class Rewrite(NamedTuple):
    pattern: str
    replacement: str


class Sentence(NamedTuple):
    identifier: str
    pattern: str


class Rule(NamedTuple):
    """A license rule. `sequence` lists consecutive sentence identifiers; `?` marks one optional."""

    license: str
    category: str
    sequence: str


# Phrases that grant a license, and the words allowed between the phrase and the license name.
_GRANT_PHRASE = (
    r"(?:(?:(?:re)?licensed|released|(?:re)?distributed|available|published|provided|offered|shared"
    r"|used|modify it|but) under|subject to|governed by|covered by)"
)
_NAME_PREFIX = (
    r"(?: either| both)?(?: the terms(?: and conditions)?| version \d(?: \d)?)?(?: of)?"
    r"(?: either| both)?(?: the| an?)?"
)
# Words allowed between two license names, and between a name and its version number.
_NAME_SEPARATOR = (
    r"(?: (?:licenses?|international|unported|and|or|as well as|at your option|also|alternatively"
    r"|under)){0,6}"
)
_VERSION = (
    r"(?: (?:software|public|license|as published by the free software foundation|inc|either|gnu"
    r"|[al]?gpl|mpl|epl)){0,6}(?: version | v |v| v| )?"
)
_OR_LATER = (
    r"(?: 0)?(?: of the license)? or(?: at your option)?(?: any)? later(?: version)?"
)
_ONLY = r"(?: 0)?(?: only)?"
_CC_BY = r"(?:cc by|creative commons (?:cc by|attribution))"

# Name and version patterns for the GNU licenses.
_GNU = {
    "AGPL": ("affero (?:general public license|gpl)|agpl", {"3.0": "3"}),
    "LGPL": (
        "(?:lesser|library) (?:general public license|gpl)|lgpl",
        {"3.0": "3", "2.1": "2 1", "2.0": "2"},
    ),
    "GPL": ("general public license|gpl", {"3.0": "3", "2.0": "2", "1.0": "1"}),
}

# Creative Commons license terms, in abbreviated and full form.
_CC_TERMS = {
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv[a-z]*",
    "SA": "sa|share ?alike",
}
_CC_KINDS = {
    ("NC", "ND"): "restricted",
    ("NC", "SA"): "restricted",
    ("NC",): "restricted",
    ("ND",): "restricted",
    ("SA",): "copyleft",
    (): "permissive",
}
_CC_VERSIONS = {"-4.0": " 4 0", "-3.0": " 3 0", "-2.5": " 2 5", "-2.0": " 2 0", "": ""}

# Licenses that a single sentence can grant by name, as (SPDX id, category, name pattern). A longer
# name must come before any name that is a prefix of it.
_NAMED_LICENSES = (
    ("Proprietary", "proprietary", "proprietary|commercial license"),
    *(
        (
            f"{name}-{version}{suffix}",
            "copyleft",
            f"(?:gnu )?(?:{pattern}){_VERSION}{version_pattern}{suffix_pattern}",
        )
        for name, (pattern, versions) in _GNU.items()
        for version, version_pattern in versions.items()
        for suffix, suffix_pattern in (("-or-later", _OR_LATER), ("", _ONLY))
    ),
    *(
        (name, "copyleft", f"(?:gnu )?(?:{pattern})")
        for name, (pattern, _) in _GNU.items()
    ),
    ("MPL-2.0", "copyleft", f"(?:mozilla public license|mpl){_VERSION}2(?: 0)?"),
    ("EPL-2.0", "copyleft", f"(?:eclipse public license|epl){_VERSION}2(?: 0)?"),
    *(
        (
            "-".join(["CC-BY", *terms]) + suffix,
            category,
            _CC_BY
            + "".join(f" (?:{_CC_TERMS[term]})" for term in terms)
            + version_pattern,
        )
        for terms, category in _CC_KINDS.items()
        for suffix, version_pattern in _CC_VERSIONS.items()
    ),
    ("Apache-2.0", "permissive", f"apache{_VERSION}2(?: 0)?"),
    ("BSD-3-Clause", "permissive", "bsd 3 clause|3 clause bsd|new bsd"),
    ("BSD-2-Clause", "permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    ("MIT-0", "permissive", "mit 0|mit no attribution"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("CC0-1.0", "public_domain", "(?:creative commons (?:zero|cc0)|cc0)(?: 1 0)?"),
    ("Unlicense", "public_domain", "unlicense"),
)
_ANY_NAME = "|".join(pattern for _, _, pattern in _NAMED_LICENSES)
_STRICT_NAME = "|".join(
    pattern for _, category, pattern in _NAMED_LICENSES if category in CATEGORIES[:3]
)
# Name prefixes that declare a license without a grant phrase, as in an image credit.
_CREDIT = r"cc by (?:nc|nd|sa|\d \d)\b|cc0 1 0"
# Matches anything that looks like a license name, including unlisted ones.
_GENERIC_NAME = r"(?:\S+ ){0,5}?(?!(?:the|this|that|these|an?|of) )\S+ licenses?|\S+pl|bsd|cddl|eula|gfdl|odbl"

# Negation cues, the grant phrases they can negate within a clause, and the words that end it.
_NEGATION = (
    r"(?:not|never|cannot|nor|no longer|formerly|previously)"
    r"(?: (?!(?:and|but|is|are|it|only|so|unless|except|which) )\S+){0,5}?"
    r"|(?:no (?:part|portion)s?|none|nothing|neither)(?: (?!(?:but|unless|except) )\S+){0,10}?|no"
)
_NEGATABLE = rf"{_GRANT_PHRASE}|under|public domain|free and unencumbered|permission is hereby|{_CREDIT}"
_NEGATION_END = (
    r" (?:but|except|unless|instead|however|and is|it is|all rights)(?!\S)|$"
)

# Applied to the full lowercased text: each operand of an SPDX expression becomes a separate tag and
# sentence, and a "License:" field becomes a grant. Exceptions are dropped, as they only add rights.
TAGS = (
    Rewrite(
        r"(?:spdx-licen[cs]e-identifier:|\G(?!\A)[ \t)]+(?:and|or|with)\b)[ \t(\"']*([\w.+-]+)"
        r"(?: with [\w.-]*(?:exception|note)[\w.-]*)?",
        "\n\nspdx license identifier $1\n\n",
    ),
    Rewrite(r"(?<![a-z\d] ?)licen[cs]es?\"? ?:(?=[ \t]*\S)", " licensed under "),
)

# Normalization rewrites, applied to each sentence.
SPELLINGS = (
    Rewrite("licenc", "licens"),
    Rewrite("licenses? ?:", "license field "),
    Rewrite("n['’]t", " not"),
    Rewrite(r"(?<=\d)\+", " or later "),
    Rewrite(r"[^\p{L}\p{N}]+", " "),
)

# Applied to each normalized sentence: negated grants are removed, and each granted license becomes
# its own clause. Restrictive licenses also match on weaker wording, without a full grant phrase.
CLAUSES = (
    Rewrite(
        rf"(?<!\S)(?:{_NEGATION}) (?:{_NEGATABLE})(?!\S).*?(?={_NEGATION_END})",
        f" {CLAUSE_END} license denied {CLAUSE_END}",
    ),
    Rewrite(
        rf"(?:(?<!\S)(?:{_GRANT_PHRASE}|license field|^license){_NAME_PREFIX} |\G(?!\A){_NAME_SEPARATOR}{_NAME_PREFIX} "
        rf"|(?<!\S)(?:under{_NAME_PREFIX} (?={_STRICT_NAME})|(?:is|are) (?=(?:{_STRICT_NAME}) licensed)"
        rf"|(?={_CREDIT})))({_ANY_NAME})(?!\S)",
        f"{CLAUSE_END} license $1 {CLAUSE_END}",
    ),
)

# Each clause gets the identifier of the first pattern that matches it.
SENTENCES = (
    Sentence("denial", "^license denied$"),
    *(
        Sentence(
            f"grant:{name}", f"^(?:license|spdx license identifier) (?:{pattern})$"
        )
        for name, _, pattern in _NAMED_LICENSES
    ),
    Sentence(
        "non_commercial",
        "non ?commercial (?:use|purposes) only|not for commercial use|commons clause",
    ),
    Sentence(
        "mit:grant",
        "permission is hereby granted free of charge to any person obtaining",
    ),
    Sentence("mit:notice", "this permission notice shall be included in all copies"),
    Sentence(
        "isc:grant",
        "permission to use copy modify and (?:or )?distribute this software for",
    ),
    Sentence("isc:as_is", "provided as is and the authors? disclaims? all warranties"),
    Sentence(
        "bsd:grant", "redistribution and use in source and binary forms with or without"
    ),
    Sentence(
        "bsd:source", "redistributions of source code must retain the above copyright"
    ),
    Sentence(
        "bsd:binary",
        "redistributions in binary form must reproduce the above copyright",
    ),
    Sentence("bsd:advertising", "all advertising materials mentioning features or use"),
    Sentence("bsd:endorsement", "be used to endorse or promote products derived"),
    Sentence(
        "unlicense:grant",
        "free and unencumbered software released into the public domain",
    ),
    Sentence(
        "apache:compliance",
        "may not use this file except in compliance with the license",
    ),
    Sentence(
        "copy_available",
        "(?:may obtain|should have received) a copy of the .{0,40}license",
    ),
    Sentence(
        "see_license",
        "see the .{0,40}license for (?:more details|the specific language)",
    ),
    Sentence(
        "no_warranty",
        "without (?:any )?warrant(?:y|ies)|warranties .{0,200}are disclaimed",
    ),
    Sentence("no_liability", "in no event shall .{0,120}be liable"),
    Sentence(
        "dedication", "(?:dedicated|released|placed) (?:in|into|to) the public domain"
    ),
    Sentence(
        "rights_reserved",
        "all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados",
    ),
    Sentence(
        "unknown",
        "licensed under|spdx license identifier|redistributions?"
        rf"|(?:{_GRANT_PHRASE}|^(?:license )?(?:and|or)){_NAME_PREFIX} (?:{_GENERIC_NAME})",
    ),
    Sentence("copyright", r"copyright (?:c )?\d{4}"),
)

# Order matters: each rule consumes the sentences it matches, so longer sequences must come before
# their subsequences.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "rights_reserved? bsd:grant bsd:source bsd:binary bsd:advertising bsd:endorsement",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "rights_reserved? bsd:grant bsd:source bsd:binary bsd:endorsement",
    ),
    Rule(
        "BSD-2-Clause", "permissive", "rights_reserved? bsd:grant bsd:source bsd:binary"
    ),
    Rule("MIT", "permissive", "rights_reserved? mit:grant mit:notice"),
    Rule("MIT-0", "permissive", "rights_reserved? mit:grant no_warranty"),
    Rule("ISC", "permissive", "rights_reserved? isc:grant isc:as_is"),
    Rule("Unlicense", "public_domain", "unlicense:grant"),
    *(
        Rule(name, category, f"rights_reserved? grant:{name}")
        for name, category, _ in _NAMED_LICENSES
    ),
    Rule("Public-Domain", "public_domain", "dedication"),
    Rule("All-Rights-Reserved", "proprietary", "rights_reserved"),
    Rule("Non-Commercial", "restricted", "non_commercial"),
    Rule("Unknown", "restricted", "unknown"),
)
