"""Tests for benchmark leak detection, checked against a brute-force scan of every window."""

import math
import random
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

from pageworth.llm import queries
from pageworth.llm.corpus import read_table
from pageworth.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from pageworth.llm.simhash import find_candidate_pairs, within_radius
from pageworth.sources.literals import literal_rows
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents_from_rows,
    make_documents,
    make_words,
    with_extra_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def brute_force(texts: list[str], items: list[str], config: MatchConfig) -> list[tuple]:
    def extract_shingles(text):
        words = text.split()
        return list(zip(*(words[offset:] for offset in range(config.width))))

    item_frequency = Counter(
        shingle for item in items for shingle in set(extract_shingles(item))
    )

    def sum_idf(shingles):
        return sum(
            math.ceil(1000 * math.log1p(len(items) / item_frequency.get(shingle, 1)))
            for shingle in shingles
        )

    leaks = []
    for doc_id, doc in enumerate(map(extract_shingles, texts)):
        for item_id, item in enumerate(map(extract_shingles, items)):
            starts = range(max(1, len(doc) - len(item) + 1))
            windows = [set(doc[start : start + len(item)]) for start in starts]
            scores = [
                sum_idf(window & set(item)) / sum_idf(window | set(item))
                for window in windows
            ]
            if max(scores) >= config.similarity:
                leaks.append((doc_id, item_id, scores.index(max(scores)), max(scores)))
    return leaks


def make_contaminated_corpus(seed: int) -> tuple[list[str], list[str]]:
    """Generate items with a shared prefix, and documents containing them with up to three edits."""
    rng = random.Random(seed)
    items = [
        make_words(0, 6) + make_words(i, rng.randrange(15, 70)) for i in range(1, 9)
    ]
    texts = []
    for i in range(120):
        leak = list(rng.choice(items))
        for _ in range(i % 4):
            pos = rng.randrange(len(leak))
            leak[pos : pos + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        context = make_words(100 + i, 40)
        texts.append(
            context[: rng.choice([0, 20])] + leak + context[rng.choice([20, 40]) :]
        )
    return list(map(" ".join, texts)), list(map(" ".join, items))


def run_find_leaks(spark, texts, items, config=MatchConfig()):
    items_df = literal_rows(spark, list(enumerate(items)), ITEM_SCHEMA)
    return find_leaks(make_documents(spark, texts), items_df, config)


def test_wide_radius_matches_brute_force(spark, large_tables):
    texts, items = make_contaminated_corpus(1)
    config = MatchConfig(width=3, similarity=0.7, radius=30)
    leaks = run_find_leaks(spark, texts, items, config).drop("n_words", "distance")
    assert_same_rows(leaks, brute_force(texts, items, config))


def test_default_radius_has_high_recall_and_no_false_positives(spark):
    texts, items = make_contaminated_corpus(2)
    expected = {row[:2]: row[3] for row in brute_force(texts, items, MatchConfig())}
    actual = {row[:2] for row in run_find_leaks(spark, texts, items).collect()}
    edited = {pair for pair, similarity in expected.items() if similarity < 1}
    assert expected.keys() - edited <= actual <= expected.keys()
    assert len(edited) > 20 and len(actual & edited) >= 0.95 * len(edited)


def test_handles_case_punctuation_ties_edge_cases_and_long_texts(spark):
    item = "Wie groß ist die Straße nach Köln?"
    texts = [
        f"WIE GROSS, IST\nDIE | STRASSE!! NACH KÖLN und {item}",
        " ".join(make_words(1, 100_000)) + " " + item,
        "Wie groß ist die Straße",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_sorted_rows(
        run_find_leaks(spark, texts, [item, None, "", "one"])
    ) == [
        (0, 0, 0, 7, 0, 1.0),
        (1, 0, 100_000, 7, 0, 1.0),
        (6, 3, 0, 1, 0, 1.0),
    ]


def test_finds_short_and_unsegmented_items_without_false_positives(spark):
    chinese = "下列哪一个城市是中华人民共和国的首都并且有最多的大学"
    items = [
        "Ishmael",
        "Herman Melville",
        "call me maybe",
        "who wrote moby dick",
        chinese,
    ]
    items += ["ใครเขียน", "what is the capital of France"]
    quotes = [f"Well: {item}" for item in items[:3]]
    quotes += [items[3], f"请问{chinese}呢", "ถามว่าใครเขียนนะ", f"{items[6]}, then?"]
    negatives = [
        "Melville, Herman",
        "call me",
        "who wrote moby",
        "what is the capital of Spain",
    ]
    leaks = run_find_leaks(
        spark, [*quotes, chinese.replace("首", "古"), *negatives, chinese[:9]], items
    )
    assert collect_sorted_rows(leaks.select("doc_id", "item_id")) == [
        *((i, i) for i in range(7)),
        (7, 4),
    ]


def test_finds_single_word_edits_without_flagging_clean_documents(
    spark, data_dir, site
):
    items = [
        row.text for row in read_table(spark, data_dir / "sf0.1", "benchmark").collect()
    ]
    clean_texts = [row.text for row in read_table(spark, site, "documents").collect()]
    # Reverse the word order so documents share the benchmark's vocabulary but none of its passages.
    clean_texts = [" ".join(reversed(text.split())) for text in clean_texts]
    texts = []
    for i, words in enumerate(map(str.split, items)):
        words[len(words) // 2] = clean_texts[i].split()[0] + "x" * (i % 2)
        texts.append(" ".join([clean_texts[i], *words, clean_texts[-i]]))
    leaks = run_find_leaks(spark, texts + clean_texts, items).collect()
    assert all(row.doc_id == row.item_id for row in leaks)
    assert len(leaks) >= 0.95 * len(items)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    first, second, third = (" ".join(make_words(seed, 9)) for seed in range(3))
    rows = [
        (None, first),
        (1, first),
        (1, first),
        (2, second),
        (3, third),
        (3, third),
        (4, None),
    ]
    docs = with_extra_columns(
        documents_from_rows(spark, rows), "item_id", "words", "size"
    )
    items = literal_rows(
        spark, [(7, first), (7, first), (7, second), (None, third)], ITEM_SCHEMA
    )
    items = with_extra_columns(items, "doc_id", "version")
    assert collect_sorted_rows(find_leaks(docs, items).select("doc_id", "item_id")) == [
        (1, 7),
        (2, 7),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, items)) == collect_sorted_rows(
        docs.filter("doc_id > 2").distinct()
    )
    assert find_leaks(docs.limit(0), items).collect() == []
    assert drop_contaminated(docs, items.limit(0)).count() == 4


@pytest.mark.parametrize("radius", [0, 5, 17])
def test_within_radius_returns_each_match_once(spark, radius):
    rng = random.Random(radius)
    item_fingerprints = [rng.getrandbits(64) for _ in range(10)]
    probes = [
        rng.choice(item_fingerprints)
        ^ sum(1 << bit for bit in rng.sample(range(64), radius + i % 2))
        for i in range(300)
    ]

    def make_df(fingerprints, id_column):
        rows = [(i, value - 2**63) for i, value in enumerate(fingerprints)]
        return literal_rows(spark, rows, f"{id_column} int, fingerprint long")

    matches = within_radius(
        make_df(probes, "probe"), make_df(item_fingerprints, "item"), radius
    )
    assert collect_sorted_rows(matches) == collect_sorted_rows(
        (probe, item, (a ^ b).bit_count())
        for probe, a in enumerate(probes)
        for item, b in enumerate(item_fingerprints)
        if (a ^ b).bit_count() <= radius
    )


def test_unrelated_candidate_rate_is_below_one_percent_for_50k_items(spark):
    items = spark.range(50_000).selectExpr("id AS item", "xxhash64(id) AS fingerprint")
    windows = spark.range(200).selectExpr(
        "id AS window", "xxhash64(id, 1) AS fingerprint"
    )
    assert (
        find_candidate_pairs(windows, items, MatchConfig().radius).count()
        < 0.01 * 200 * 50_000
    )


def test_within_radius_runs_as_first_query_in_new_session(tmp_path):
    script = f"""
from pageworth.llm.simhash import within_radius
from pageworth.session import build_session
from pageworth.sources.literals import literal_rows
spark = build_session("local[1]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
sides = [literal_rows(spark, [(1, 5)], name + " int, fingerprint long") for name in "ab"]
assert within_radius(*sides, 17).collect() == [(1, 1, 0)]
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[2], check=True
    )


def test_query_finds_all_exact_matches_without_python_udfs(spark, site, stored_tables):
    def read_normalized_texts(table_name):
        rows = read_table(spark, site, table_name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.upper())) for row in rows}

    docs = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    exact_matches = {
        (doc, item) for doc in docs for item in items if items[item] in docs[doc]
    }
    leaks = queries.benchmark_leaks(spark, site).filter("similarity = 1")
    assert exact_matches and {row[:2] for row in leaks.collect()} == exact_matches
    for plan, _ in stored_tables:
        assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
