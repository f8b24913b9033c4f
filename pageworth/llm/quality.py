"""Rule-based quality filtering: a table of thresholds, compiled into built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.llm.columns import (
    bind,
    indices,
    text_or_empty,
    with_struct_fields,
    words,
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al como con del el es las lo los no para por se su una y
    """.split())

# Metric name -> (numerator column, denominator column). The denominator is None for raw counts.
METRICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "stop_words": ("n_stop_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "bullet_lines": ("n_bullet_lines", "n_lines"),
    "ellipsis_lines": ("n_ellipsis_lines", "n_lines"),
}

_ColumnTransform = Callable[[Column], Column]


@dataclass(frozen=True)
class Threshold:
    """Inclusive lower and upper bounds for one of the `METRICS`."""

    measure: str
    at_least: float = 0
    at_most: float = float("inf")

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose from {list(METRICS)}"
            )

    def is_met(self) -> Column:
        numerator, denominator = METRICS[self.measure]
        value = (
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            if denominator
            else F.col(numerator)
        )
        return value.between(self.at_least, self.at_most)


THRESHOLDS = (
    Threshold("words", at_least=50),
    Threshold("word_length", at_least=3, at_most=10),
    Threshold("symbols", at_most=0.1),
    Threshold("capitals", at_most=0.4),
    Threshold("stop_words", at_least=0.04),
    Threshold("repeated_words", at_most=0.5),
    Threshold("duplicate_lines", at_most=0.5),
    Threshold("bullet_lines", at_most=0.9),
    Threshold("ellipsis_lines", at_most=0.3),
)


def with_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Compute and check quality metrics on the full `text`, in one pass with no shuffle or UDF.

    Adds or overwrites these columns:
        n_words, word_chars: count of whitespace-delimited words, and their total code points.
        n_symbols, n_capitals: counts of characters in `#*$%&|<>` and of uppercase letters.
        n_stop_words: count of words that exactly match an entry in `stop_words`.
        n_repeat_words: count of words covered by a word trigram that occurs more than once.
        n_lines, n_dup_lines: counts of non-blank lines and of those duplicating an earlier line.
        n_bullet_lines, n_ellipsis_lines: counts of list items and of lines ending in an ellipsis.
        failed_rules, kept: the metrics outside their thresholds, and whether all rules passed.

    Null text is treated as empty, and a ratio with a zero denominator is 0. Thresholds are
    inclusive. Rows are processed independently regardless of id, so duplicates are preserved and
    empty input returns no rows.
    """
    with_counts = with_struct_fields(docs, _compute_counts(text_or_empty(), stop_words))
    violations = [F.when(~rule.is_met(), rule.measure) for rule in thresholds]
    failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
    return with_counts.withColumns(
        {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return rows that pass `with_quality`, with input columns unchanged even if names collide."""
    evaluated = with_quality(
        docs.select("text", F.struct("*").alias("row")), thresholds, stop_words
    )
    return evaluated.filter("kept").select("row.*")


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts(parts: Column) -> Column:
        tokens, lines = parts[0], parts[1]
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": _count_if(
                tokens, lambda word: word.isin(sorted(stop_words))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": _count_if(
                lines, lambda line: line.rlike(r"^\s*[-*•‣▪]\s")
            ),
            "n_ellipsis_lines": _count_if(lines, _ends_with_ellipsis),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(F.array(words(text), non_blank_lines), build_counts)


def _count_repeated_words(tokens: Column) -> Column:
    """Count words covered by repeated trigrams, sorting to make duplicates adjacent.

    Integers sort much faster than strings, so trigrams are first sorted by hash, with the position
    packed into the low bits. Only those with matching hashes are then sorted as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(3)]

    candidate_starts = _duplicate_key_positions(
        indices(F.size(tokens) - 2),
        entry=lambda start: F.shiftleft(F.xxhash64(*get_trigram(start)), 31) + start,
        key=lambda entry: F.shiftright(entry, 31),
        position=lambda entry: entry.bitwiseAND(2**31 - 1),
    )
    duplicate_starts = _duplicate_key_positions(
        candidate_starts,
        entry=lambda start: F.concat_ws(" ", *get_trigram(start), start),
        key=lambda entry: F.substring_index(entry, " ", 3),
        position=lambda entry: F.substring_index(entry, " ", -1),
    )
    word_positions = F.transform(
        duplicate_starts, lambda start: F.array(start, start + 1, start + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _duplicate_key_positions(
    positions: Column,
    entry: _ColumnTransform,
    key: _ColumnTransform,
    position: _ColumnTransform,
) -> Column:
    """Return the positions whose `entry` has a duplicate `key`. Entries must sort by key."""

    def find_adjacent_duplicates(entries: Column) -> Column:
        pair_starts = F.filter(
            indices(F.size(entries) - 1),
            lambda i: key(entries[i]) == key(entries[i + 1]),
        )
        pairs = F.transform(
            pair_starts,
            lambda i: F.array(position(entries[i]), position(entries[i + 1])),
        )
        return F.array_distinct(F.flatten(pairs).cast("array<int>"))

    return bind(F.sort_array(F.transform(positions, entry)), find_adjacent_duplicates)


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_if(values: Column, predicate: _ColumnTransform) -> Column:
    return F.size(F.filter(values, predicate))
