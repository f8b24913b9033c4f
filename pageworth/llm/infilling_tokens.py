"""Tokenize fill-in-the-middle (FIM) documents into token ids for model training."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pageworth.llm.batches import chunks, counts_to_offsets
from pageworth.llm.columns import bind, text_or_empty, with_struct_fields
from pageworth.llm.fill_in_middle import (
    FORMS,
    PLAIN,
    InfillingConfig,
    split_sections,
    with_infilling,
)
from pageworth.llm.tokens import END_ID, ID_TYPE, Encoder, to_binary, tokenizer_path


class SentinelIds(NamedTuple):
    """Ids of the sentinel tokens that mark the start of each section."""

    prefix: int
    suffix: int
    middle: int


def with_infilling_ids(
    docs: DataFrame,
    infilling: InfillingConfig = InfillingConfig(),
    tokenizer: str | None = None,
    sentinel_ids: SentinelIds | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Apply `with_infilling` and tokenize the result, in a single pass without a shuffle.

    Tokenizing `output` directly would split each sentinel into several tokens, which could merge
    with adjacent text. Instead, each section is tokenized separately and prefixed with one sentinel
    id. `sentinel_ids` defaults to the first three ids after the tokenizer's vocabulary, so no input
    text can produce them.

    Also adds these columns, replacing any with the same names:
        ids: the token ids followed by `end_id`, in the binary format described in `tokens`.
        middle_start: the offset of the middle's first token, for training on the middle only. It is
            0 for a plain document, which has no sentinels.

    A null or empty text yields only `end_id`, and an empty section only its sentinel. Special token
    strings in a text are encoded as plain text. Rows are tokenized independently and without
    truncation, regardless of id, so duplicates are preserved and empty input returns no rows.
    """
    path = tokenizer_path(tokenizer)
    if sentinel_ids is None:
        first_unused_id = max(Tokenizer.from_file(path).get_vocab().values()) + 1
        sentinel_ids = SentinelIds(*range(first_unused_id, first_unused_id + 3))
    if len({*sentinel_ids, end_id}) < 4:
        raise ValueError(
            f"{sentinel_ids} must differ from each other and from the end, {end_id}"
        )

    # For a plain document, the suffix holds the entire text.
    lengths = (F.coalesce(name, F.lit(0)) for name in ("prefix_chars", "middle_chars"))
    sections = split_sections(text_or_empty(), *lengths)

    def assemble_ids(encoded: Column) -> Column:
        tokens = {name: encoded[i] for i, name in enumerate(sections)}
        with_sentinel = {
            name: F.concat(_token_literal(getattr(sentinel_ids, name)), ids)
            for name, ids in tokens.items()
        }
        is_plain = F.col("form") == PLAIN
        ids = F.when(is_plain, tokens["suffix"])
        for form, order in FORMS.items():
            ids = ids.when(
                F.col("form") == form,
                F.concat(*(with_sentinel[name] for name in order)),
            )
        n_context_ids = (
            F.length(with_sentinel["prefix"]) + F.length(with_sentinel["suffix"])
        ) / ID_TYPE.itemsize
        return F.struct(
            F.concat(ids, _token_literal(end_id)).alias("ids"),
            F.when(is_plain, 0)
            .otherwise(n_context_ids + 1)
            .cast("long")
            .alias("middle_start"),
        )

    encoded = _encode_texts(F.array(*sections.values()), path)
    return with_struct_fields(
        with_infilling(docs, infilling), bind(encoded, assemble_ids)
    )


def _token_literal(token_id: int) -> Column:
    return F.lit(np.array(token_id, ID_TYPE).tobytes())


def _encode_texts(texts: Column, path: str) -> Column:
    """Encode each text in an array column as binary token ids."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(path, plain_specials=True)
        for text_lists in batches:
            flattened = pa.record_batch({"text": text_lists.flatten()})
            ids = [
                to_binary(*encoder.encode(chunk["text"]))
                for chunk in chunks([flattened])
            ]
            offsets = pa.array(
                counts_to_offsets(text_lists.value_lengths().to_numpy()), pa.int32()
            )
            yield pa.ListArray.from_arrays(offsets, pa.concat_arrays(ids))

    return F.arrow_udf(encode, "array<binary>")(texts)
