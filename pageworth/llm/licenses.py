"""Sentence-level license detection using only built-in Spark functions.

See German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of
Source Code Files" (2010). Each text is encoded as a string of sentence identifiers. Rules are then
applied in order, each replacing the identifier sequences it matches with its own index.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.llm.columns import bind, text_or_empty, with_struct_fields
from pageworth.llm.license_rules import (
    CATEGORIES,
    CLAUSE_END,
    CLAUSES,
    KEYWORDS,
    RULES,
    SENTENCES,
    SPELLINGS,
    TAGS,
    Rewrite,
    Rule,
    Sentence,
)

# A sentence ends at punctuation followed by whitespace, or at a blank line or empty comment line.
# Other line breaks are treated as line wrapping, and "v." as an abbreviation.
_SENTENCE_END = r"""[.!?:](?<!\bv\.|licen[cs]e:|under:)["')]*\s|\n[ \t\r#*/]*\n"""
# Placeholder for a non-license sentence. It prevents a rule from matching across that sentence.
_UNMATCHED_ID = "-"


def with_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sentences: Sequence[Sentence] = SENTENCES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Detect license statements in the full `text` of each row, in one pass with no shuffle.

    Matching ignores case, punctuation, comment markers and line wrapping. All licenses in a
    multi-license notice are reported, including alternatives, but negated mentions are excluded.
    A grant of an unlisted license is reported as `Unknown` and treated as restricted.

    Adds or overwrites these columns:
        license_sentences: identifiers of the recognized sentences, in order.
        licenses: distinct licenses detected, in order of appearance.
        license, license_category: the most restrictive license, with ties broken by `rules` order.

    Text that is null, empty or has no license statement yields empty arrays and nulls. Rows are
    processed independently regardless of id or length, so duplicates are preserved and empty input
    returns no rows.
    """
    ranked_rules = sorted(rules, key=lambda rule: CATEGORIES.index(rule.category))
    names = F.lit([rule.license for rule in ranked_rules])
    categories = F.lit([rule.category for rule in ranked_rules])

    def match_licenses(sentence_ids: Column) -> Column:
        id_string = F.concat(F.lit(" "), F.array_join(sentence_ids, " "), F.lit(" "))
        for rule in rules:
            id_string = F.regexp_replace(
                id_string, _rule_pattern(rule), f"#{ranked_rules.index(rule)} "
            )
        known_ids = F.array_remove(sentence_ids, _UNMATCHED_ID)
        rule_indices = F.regexp_extract_all(id_string, F.lit(r" #(\d+)"), 1).cast(
            "array<int>"
        )
        return bind(
            F.when(F.size(known_ids) > 0, rule_indices).otherwise(F.array()),
            lambda matched: F.struct(
                F.get(names, F.array_min(matched)).alias("license"),
                F.get(categories, F.array_min(matched)).alias("license_category"),
                F.array_distinct(F.transform(matched, lambda i: names[i])).alias(
                    "licenses"
                ),
                known_ids.alias("license_sentences"),
            ),
        )

    return with_struct_fields(
        docs, bind(_classify_sentences(sentences, keywords), match_licenses)
    )


def _classify_sentences(
    sentences: Sequence[Sentence], keywords: Sequence[str]
) -> Column:
    """Map sentences to identifiers, skipping list markers (no two consecutive letters)."""

    def contains_keyword(text: Column) -> Column:
        return reduce(or_, (text.contains(keyword) for keyword in keywords))

    def first_matching_id(clause: Column) -> Column:
        matches = (
            F.when(
                clause.rlike(rf"(?<!\S)(?:{sentence.pattern})(?!\S)"),
                sentence.identifier,
            )
            for sentence in sentences
        )
        return F.coalesce(*matches)

    def classify_sentence(sentence: Column) -> Column:
        normalized = _apply_rewrites(
            F.trim(_apply_rewrites(sentence, SPELLINGS)), CLAUSES
        )
        clauses = F.split(normalized, f" *{re.escape(CLAUSE_END)} *")
        known_ids = F.when(
            contains_keyword(sentence),
            F.array_compact(F.transform(clauses, first_matching_id)),
        )
        fallback = F.when(
            sentence.rlike(r"\p{L}{2}"), F.lit([_UNMATCHED_ID])
        ).otherwise(F.array())
        return bind(
            known_ids, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback)
        )

    def classify_text(text: Column) -> Column:
        tagged = F.when(text.contains("licen"), _apply_rewrites(text, TAGS)).otherwise(
            text
        )
        sentence_ids = F.flatten(
            F.transform(F.split(tagged, _SENTENCE_END), classify_sentence)
        )
        return F.when(contains_keyword(text), sentence_ids).otherwise(F.array())

    return bind(F.lower(text_or_empty()), classify_text)


def _apply_rewrites(text: Column, rewrites: Sequence[Rewrite]) -> Column:
    for rewrite in rewrites:
        text = F.regexp_replace(text, *rewrite)
    return text


def _rule_pattern(rule: Rule) -> str:
    patterns = (
        f"(?:{re.escape(token.removesuffix('?'))} ){'?' if token.endswith('?') else ''}"
        for token in rule.sequence.split()
    )
    return "(?<= )" + "".join(patterns)
