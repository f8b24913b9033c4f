"""Word-level language identification, with support for code-switched text."""

from __future__ import annotations

import math
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageworth.llm.batches import (
    CHUNK_BYTES,
    split_at_word_boundaries,
    enumerate_runs,
    isolate_long_rows,
    counts_to_offsets,
    run_starts,
    split_words,
)
from pageworth.llm.columns import bind, with_struct_fields, words
from pageworth.llm.crf import LinearChainCRF, NormalizedWords, fit_crf
from pageworth.operators.lookups import look_up
from pageworth.runtime import materialize, scratch_scope

UNDETERMINED = "und"
LEXICON_WORDS = 200
# Budget per chunk: bytes of text multiplied by the number of languages.
LANGUAGE_BYTES = 16 * 2**20

_MEAN_RUN_WORDS = 24
_SEQUENCE_WORDS = 96
_RESULT = (
    "lang_pred string, score double, "
    "lang_spans array<struct<start: long, n_words: long, lang: string>>"
)


class LanguageTagger(NamedTuple):
    """A fitted language tagger. Its size depends only on the number of languages."""

    languages: tuple[str, ...]
    lexicons: tuple[np.ndarray, ...]
    chain: LinearChainCRF

    def tag(self, texts: pa.Array) -> pa.StructArray:
        """Tag `texts` in chunks, which shrink as the number of languages grows."""
        max_bytes = max(min(CHUNK_BYTES, LANGUAGE_BYTES // len(self.languages)), 1)
        chunks = isolate_long_rows([pa.record_batch({"text": texts})], max_bytes)
        return pa.concat_arrays(
            [
                (
                    self._tag_long(chunk["text"][0], max_bytes)
                    if is_long
                    else self._tag_all(chunk["text"])
                )
                for chunk, is_long in chunks
            ]
        )

    def _tag_all(self, texts: pa.Array) -> pa.StructArray:
        tokens = split_words(texts)
        normalized = NormalizedWords(tokens.vocabulary)
        probs = self.chain.marginals(
            normalized.features(self.lexicons), tokens.codes, tokens.counts
        )
        row_ids = enumerate_runs(tokens.counts)[0]
        has_letter = (normalized.lengths > 0)[tokens.codes]
        votes = np.array(
            [np.bincount(row_ids, prob * has_letter, len(texts)) for prob in probs.T]
        )
        return self._described(votes, probs.argmax(axis=1), tokens.counts)

    def _tag_long(self, text: pa.Scalar, max_bytes: int) -> pa.StructArray:
        chunks = list(split_at_word_boundaries(text, max_bytes))

        @lru_cache(1)
        def score_chunk(index: int) -> tuple[np.ndarray, np.ndarray]:
            tokens = split_words(pa.array([bytes(chunks[index])]).view(pa.string()))
            normalized = NormalizedWords(tokens.vocabulary)
            emissions = self.chain.evidence(
                normalized.features(self.lexicons), tokens.codes
            )
            return emissions, (normalized.lengths > 0)[tokens.codes]

        votes = np.zeros(len(self.languages))
        labels = [np.empty(0, np.uint16)]
        marginals = self.chain.marginals_in_pieces(
            lambda index: score_chunk(index)[0], len(chunks)
        )
        for index, probs in enumerate(marginals):
            votes += probs[score_chunk(index)[1]].sum(axis=0, dtype=float)
            labels.append(probs.argmax(axis=1).astype(np.uint16))
        labels = np.concatenate(labels)
        return self._described(votes[:, None], labels, np.array([len(labels)]))

    def _described(
        self, votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        """Build the result structs from `votes` (languages x texts) and per-word `labels`."""
        is_known = votes.any(axis=0) & (self.languages != (UNDETERMINED,))
        scores = np.divide(
            votes.max(0), votes.sum(0), out=np.zeros(len(counts)), where=is_known
        )
        names = pa.array([*self.languages, UNDETERMINED])
        predictions = names.take(
            np.where(is_known, votes.argmax(axis=0), len(self.languages))
        )

        word_offsets = counts_to_offsets(counts)
        span_starts = np.union1d(run_starts(labels), word_offsets[:-1][counts > 0])
        span_offsets = np.searchsorted(span_starts, word_offsets)
        relative_starts = span_starts - np.repeat(
            word_offsets[:-1], np.diff(span_offsets)
        )
        spans = pa.StructArray.from_arrays(
            [
                relative_starts,
                np.diff(span_starts, append=len(labels)),
                names.take(labels[span_starts]),
            ],
            ["start", "n_words", "lang"],
        )
        return pa.StructArray.from_arrays(
            [
                predictions,
                scores,
                pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans),
            ],
            ["lang_pred", "score", "lang_spans"],
        )


def fit_language_tagger(
    labelled: DataFrame,
    sample_documents: int = 1200,
    excerpt_words: int = 48,
    excerpt_chars: int = 2000,
) -> LanguageTagger:
    """Fit a tagger on a bounded sample of the `text` and `lang` columns.

    The sample holds one excerpt of at most `excerpt_words` words and `excerpt_chars` characters
    from each of up to `sample_documents` documents. It is stratified equally by language, and both
    documents and excerpts are selected by text hash. Since each document has only one label, runs
    of words from different documents are spliced into code-switched training sequences.

    Duplicate texts count once. Rows with no language or no letters are skipped. If no rows remain,
    the tagger labels every text as undetermined.
    """
    with scratch_scope():
        sample = _sample_excerpts(
            labelled, sample_documents, excerpt_words, excerpt_chars
        ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    sample_langs = sample["lang"].to_pylist()
    languages = tuple(sorted(set(sample_langs))) or (UNDETERMINED,)
    tokens = split_words(sample["text"].combine_chunks())
    labels = np.repeat(
        np.array([languages.index(lang) for lang in sample_langs], int), tokens.counts
    )

    normalized = NormalizedWords(tokens.vocabulary)
    hashes = normalized.hashes[tokens.codes]
    has_letter = normalized.lengths[tokens.codes] > 0
    lexicons = tuple(
        _most_frequent_words(hashes[has_letter & (labels == label)])
        for label in range(len(languages))
    )
    order = _shuffle_word_runs(len(labels))
    lengths = np.bincount(np.arange(len(order)) // _SEQUENCE_WORDS)
    features = list(normalized.features(lexicons))
    crf = fit_crf(features, tokens.codes[order], lengths, labels[order], len(languages))
    return LanguageTagger(languages, lexicons, crf)


def with_language(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """Tag the language of every word in `text`, without a shuffle. No other column is read.

    Adds these columns, replacing any with the same names:
        lang_pred: the language with the largest expected share of the words that contain a letter.
            Ties go to the first language by name.
        score: that language's expected share.
        lang_spans: the runs of words with the same most probable language, in order.

    A null text, or one with no letters, is `UNDETERMINED` with score 0. Rows are tagged
    independently and without truncation, regardless of id, so duplicates are preserved and empty
    input returns no rows.
    """

    def tag(texts: pa.Array) -> pa.Array:
        return tagger.tag(texts)

    return with_struct_fields(
        docs, F.arrow_udf(tag, _RESULT)(F.col("text").cast("string"))
    )


def _sample_excerpts(
    labelled: DataFrame, documents: int, length: int, chars: int
) -> DataFrame:
    def sample_start(total_size: Column, slice_size: int) -> Column:
        return (
            F.pmod("draw", F.greatest(total_size - slice_size + 1, F.lit(1))).cast(
                "int"
            )
            + 1
        )

    def extract_excerpt(tokens: Column) -> Column:
        excerpt = F.array_join(
            F.slice(tokens, sample_start(F.size(tokens), length), length), " "
        )
        return F.substr(excerpt, sample_start(F.length(excerpt), chars), F.lit(chars))

    eligible = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    eligible = eligible.select(
        F.col("lang").cast("string"), "text", F.xxhash64("text").alias("draw")
    )
    text_hashes = materialize(eligible.select("lang", "draw").distinct())
    lang_counts = materialize(text_hashes.groupBy("lang").count())
    docs_per_lang = math.ceil(documents / max(lang_counts.count(), 1))
    # Hashes are uniform, so a prefilter finds each language's smallest without ranking all of them.
    sampled_keys = (
        look_up(text_hashes, lang_counts, ["lang"])
        .filter(f"(draw / pow(2, 64) + 0.5) * count <= {2 * docs_per_lang + 50}")
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= docs_per_lang)
        .orderBy("rank", "lang")
        .limit(documents)
    )
    sampled_docs = eligible.join(
        F.broadcast(materialize(sampled_keys)), ["lang", "draw"], "left_semi"
    )
    return sampled_docs.select(
        "lang", bind(words(), extract_excerpt).alias("text")
    ).distinct()


def _most_frequent_words(hashes: np.ndarray) -> np.ndarray:
    """Return the most frequent words, excluding singletons to avoid overfitting to the lexicon."""
    distinct, counts = np.unique(hashes, return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return distinct[top_indices[counts[top_indices] > 1]]


def _shuffle_word_runs(count: int) -> np.ndarray:
    """Return a permutation of `count` words that shuffles contiguous runs of random length."""
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(count) < 1 / _MEAN_RUN_WORDS)
    return np.argsort(rng.permutation(count + 1)[run_ids], kind="stable")
