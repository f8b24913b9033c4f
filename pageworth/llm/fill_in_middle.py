"""Fill-in-the-middle (FIM): move a span of each document to its end to train a model on infilling.

See Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Spark
samples the split points and assembles the output; `content_chunks` finds their character offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.llm.columns import bind, text_or_empty, with_struct_fields
from pageworth.llm.content_chunks import UnitIndexer

PLAIN = "plain"
# Section order for each FIM format.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_SPLIT_COLUMNS = ("n_units", "prefix_chars", "middle_chars")


@dataclass(frozen=True)
class Sentinels:
    """Tokens that mark the start of each section. They must not overlap, or parsing is ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        suffixes = (token[start:] for token in tokens for start in range(1, len(token)))
        if any(token in other for token, other in permutations(tokens, 2)) or any(
            token.startswith(suffix) for suffix, token in product(suffixes, tokens)
        ):
            raise ValueError(f"these sentinels can overlap: {tokens}")


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling and formatting options for the FIM transform.

    Attributes:
        seed: combined with the document id to determine the split points and the format.
        percent: the percentage of documents to transform.
        spm_percent: the percentage of transformed documents that use suffix-prefix-middle order.
        unit_ends: the ASCII delimiters after which a text may be split. Defaults to newline.
    """

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    unit_ends: str = "\n"
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must be between 0 and 100")
        if not (self.unit_ends and self.unit_ends.isascii()):
            raise ValueError("unit_ends must be one or more ASCII characters")


def with_infilling(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Split each whole `text` into prefix, middle and suffix, in one pass without a shuffle.

    Four integers are derived from the SHA-256 of `seed:doc_id`, so results are independent of
    partitioning. Two select unit boundaries, including the text's ends, and two select the format.

    Adds these columns, replacing any of the same names:
        n_units: the number of lines, or other units. The last needs no trailing delimiter.
        form: one of `FORMS`, or `PLAIN` for an unchanged text.
        prefix_chars, middle_chars: the sections' lengths in code points; null if plain.
        output: the sections in the format's order, each preceded by its sentinel.

    Null text is treated as empty. A text stays plain if it is empty, contains a sentinel or has a
    null id. Equal split points give an empty middle. Rows are processed independently, whatever
    their length, so duplicates are kept and get identical output. Empty input returns no rows.
    """
    text = text_or_empty()
    sentinels = config.sentinels
    digest = F.sha2(
        F.concat(F.lit(f"{config.seed:d}:"), F.col("doc_id").cast("string")), 256
    )
    first, second, fim_draw, spm_draw = (
        F.conv(digest.substr(8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    should_transform = (text != "") & (fim_draw % 100 < config.percent)
    for sentinel in astuple(sentinels):
        should_transform &= ~text.contains(sentinel)
    fim_form = F.when(spm_draw % 100 < config.spm_percent, "spm").otherwise("psm")
    split_plan = F.struct(
        F.when(should_transform, fim_form).otherwise(PLAIN).alias("form"),
        _cuts(text, first, second, config.unit_ends).alias("cuts"),
    )

    def build_output_struct(plan: Column) -> Column:
        form, splits = plan["form"], plan["cuts"]
        return F.struct(
            splits["n_units"].alias("n_units"),
            form.alias("form"),
            *(
                F.when(form != PLAIN, splits[name]).alias(name)
                for name in _SPLIT_COLUMNS[1:]
            ),
            _assemble_output(text, form, splits, sentinels).alias("output"),
        )

    return with_struct_fields(docs, bind(split_plan, build_output_struct))


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the `output` and `form` columns of `with_infilling`."""
    text = F.when(form == PLAIN, output)
    for name, order in FORMS.items():
        tokens = [getattr(sentinels, section) for section in order]
        positions = [
            *(F.instr(output, token) for token in tokens),
            F.length(output) + 1,
        ]
        sections = {
            section: output.substr(start + len(token), end - start - len(token))
            for section, token, start, end in zip(
                order, tokens, positions, positions[1:]
            )
        }
        restored = F.concat(sections["prefix"], sections["middle"], sections["suffix"])
        text = text.when(form == name, restored)
    return text


def split_sections(
    text: Column, prefix_chars: Column, middle_chars: Column
) -> dict[str, Column]:
    """Return the prefix, middle and suffix of `text`, keyed by section name."""
    return {
        "prefix": F.left(text, prefix_chars),
        "middle": F.substr(text, prefix_chars + 1, middle_chars),
        "suffix": F.substr(text, prefix_chars + middle_chars + 1),
    }


def _assemble_output(
    text: Column, form: Column, splits: Column, sentinels: Sentinels
) -> Column:
    sections = split_sections(text, splits["prefix_chars"], splits["middle_chars"])
    output = F.when(form == PLAIN, text)
    for name, order in FORMS.items():
        tagged_sections = [
            F.concat(F.lit(getattr(sentinels, section)), sections[section])
            for section in order
        ]
        output = output.when(form == name, F.concat(*tagged_sections))
    return output


def _cuts(text: Column, first: Column, second: Column, delimiters: str) -> Column:
    """Compute `_SPLIT_COLUMNS` from two random draws. Each task caches chunks across batches."""

    def locate_splits(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        indexer = UnitIndexer(delimiters)
        result_type = pa.struct(dict.fromkeys(_SPLIT_COLUMNS, pa.int64()))
        for texts, *draws in batches:
            rows, draws = [], (column.fill_null(0).to_pylist() for column in draws)
            for unit_index, *draw_pair in zip(indexer.outlines(texts), *draws):
                start, end = sorted(
                    unit_index.chars_of(draw % (unit_index.units + 1))
                    for draw in draw_pair
                )
                rows.append((unit_index.units, start, end - start))
            yield pa.array(rows, result_type)

    return F.arrow_udf(
        locate_splits, ", ".join(f"{name} long" for name in _SPLIT_COLUMNS)
    )(text, first, second)
