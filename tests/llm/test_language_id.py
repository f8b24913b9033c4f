"""Tests for the language tagger: exact inference, held-out accuracy and code-switching."""

import tracemalloc
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pageworth.llm import crf, language_id, queries
from pageworth.llm.corpus import read_table
from pageworth.llm.crf import LinearChainCRF
from pageworth.llm.language_id import fit_language_tagger, with_language
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents_from_rows,
    make_documents,
    make_sentence,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def docs(spark, site):
    return read_table(spark, site, "documents")


@pytest.fixture(scope="module")
def tagger(docs):
    return fit_language_tagger(docs.where("doc_id % 2 = 0"))


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    model = LinearChainCRF(rng.normal(size=(3, 4)), rng.normal(size=(3, 3)))
    sequences = [[0, 1], [], [3, 2, 0, 3, 1], [2], [1, 1, 0]]
    expected = []
    for codes in sequences:
        totals = np.zeros((len(codes), 3))
        for labels in product(range(3), repeat=len(codes)):
            score = sum(model.weights[pair] for pair in zip(labels, codes))
            score += sum(
                model.transitions[transition] for transition in pairwise(labels)
            )
            for index in enumerate(labels):
                totals[index] += np.exp(score)
        expected.extend(totals / totals.sum(axis=1, keepdims=True))

    codes, lengths = np.array(sum(sequences, [])), np.array(list(map(len, sequences)))
    actual = model.marginals([(np.arange(4), np.arange(4))], codes, lengths)
    assert np.allclose(actual, expected, atol=1e-5)


@pytest.mark.parametrize("stretch", [1, 7, 2048])
@pytest.mark.parametrize("certainty", [0.1, 200])
def test_chunked_forward_messages_match_reference(monkeypatch, stretch, certainty):
    rng = np.random.default_rng(4)
    lengths = np.array([0, 1, 7, 8, 0, 14, 4200, 3, 2048, 0])
    scores = certainty * rng.normal(size=(lengths.sum(), 3))
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)
    transitions = np.exp(6 * np.eye(3) + rng.normal(size=(3, 3))).astype(np.float32)
    expected = []
    for sequence in np.split(emissions, lengths.cumsum()):
        message = np.ones(3)
        for emission in sequence:
            expected.append(message)
            message = (message * emission) @ transitions
            message /= message.sum()

    original_sweep = crf._sweep_together
    max_lengths = []

    def sweep_spy(emissions, lengths, transitions):
        max_lengths.append(lengths.max())
        return original_sweep(emissions, lengths, transitions)

    monkeypatch.setattr(crf, "_STRETCH_WORDS", stretch)
    monkeypatch.setattr(crf, "_sweep_together", sweep_spy)
    assert np.allclose(
        crf._forward_messages(emissions, lengths, transitions),
        expected,
        rtol=1e-4,
        atol=0,
    )
    assert max_lengths == [stretch]


def test_word_level_accuracy_on_code_switched_texts(spark, docs, tagger):
    held_out = (
        docs.where("doc_id % 2 = 1 AND n_chars > 900").orderBy("doc_id").collect()
    )
    segments = [
        [(word, row.lang) for word in row.text.split()[40:52]] for row in held_out
    ]
    mixed = [
        sum(segments[start : start + 4], []) for start in range(0, len(segments), 4)
    ]
    texts = [" ".join(word for word, _ in text) for text in mixed]
    is_correct = []
    for row in with_language(make_documents(spark, texts), tagger).collect():
        labels = [span.lang for span in row.lang_spans for _ in range(span.n_words)]
        is_correct += [
            label == lang
            for label, (_, lang) in zip(labels, mixed[row.doc_id], strict=True)
        ]
    assert np.mean(is_correct) >= 0.93


def test_long_text_prediction_uses_all_words(spark, tagger):
    text = "the one that is with this " * 4000 + "der und die nicht sich zu " * 12_000
    row = with_language(make_documents(spark, [text]), tagger).first()
    assert (row.lang_pred, row.score) == ("de", pytest.approx(0.75, abs=0.02))
    assert [span.lang for span in row.lang_spans] == ["en", "de"]


def test_chunking_does_not_change_labels(docs, tagger, monkeypatch):
    mixed = " ".join(row.text[:60] for row in docs.take(60))
    texts = pa.array(
        [*EDGE_CASE_TEXTS, mixed, " " * 99, "1 " * 50, " " * 99 + "x" * 99 + " der"]
    )
    unchunked = tagger.tag(texts).to_pylist()
    monkeypatch.setattr(language_id, "LANGUAGE_BYTES", 4 * 30)
    assert tagger.tag(texts).to_pylist() == [
        {**row, "score": pytest.approx(row["score"], abs=1e-5)} for row in unchunked
    ]


def test_peak_memory_does_not_scale_with_language_count():
    texts = pa.array([make_sentence(seed % 50, 300) for seed in range(2200)])
    peaks = []
    for count in (4, 50):
        model = LinearChainCRF(
            np.zeros((count, 2**crf.FEATURE_BITS)), np.zeros((count, count))
        )
        tagger = language_id.LanguageTagger(tuple(map(str, range(count))), (), model)
        tracemalloc.start()
        tagger.tag(texts)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0]


def test_handles_edge_case_texts_duplicates_column_collisions_and_empty_input(
    spark, tagger
):
    texts = [*EDGE_CASE_TEXTS, "12 + 34 = ½ ²", "x", "last word without a letter 7"]
    docs = documents_from_rows(spark, [(None, text) for text in texts * 2])
    docs = with_extra_columns(docs, "score", "record")
    for partitions in (1, 20):
        rows = with_language(docs.repartition(partitions), tagger).collect()
        assert len(rows) == 2 * len(texts)
        for row in rows:
            if any(character.isalpha() for character in row.text or ""):
                assert row.lang_pred in tagger.languages and 0 < row.score <= 1
            else:
                assert (row.lang_pred, row.score, row.record) == ("und", 0, "mine")
    assert with_language(docs.limit(0), tagger).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    unlabelled = make_documents(spark, ["some words", None]).withColumn(
        "lang", F.lit(None)
    )
    tagged = with_language(unlabelled, fit_language_tagger(unlabelled))
    assert (
        collect_sorted_rows(tagged.select("lang_pred", "score")) == [("und", 0.0)] * 2
    )


def test_sample_is_bounded_and_balanced_across_languages(docs):
    sample = language_id._sample_excerpts(
        docs, documents=40, length=5, chars=45
    ).toPandas()
    assert sample.lang.value_counts().tolist() == [10] * 4
    assert sample.text.str.split().map(len).max() == 5
    assert sample.text.str.len().max() <= 45


def test_query_is_accurate_without_label_leakage(spark, site, docs, tmp_path):
    predicted = queries.document_languages(spark, site).drop("lang_spans").collect()
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out = [row for row in predicted if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )

    corrupted_label = F.expr("if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)")
    relabelled = docs.withColumn("lang", corrupted_label).repartition(3)
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    rerun = queries.document_languages(spark, str(tmp_path)).drop("lang_spans")
    assert_same_rows(rerun, predicted, tolerance=1e-5)
