"""Detect benchmark contamination in training documents using only built-in Spark functions.

Each sliding window of an item's length gets a SimHash fingerprint. A multi-index search pairs it
with every item of that length within a Hamming radius, and the pairs are verified by exact weighted
shingle similarity. Fingerprints use only unigrams from the benchmark's vocabulary. An edit then
flips so few bits that a small radius suffices, which keeps the index selective.

There is one window per corpus word and item length, and nearly all of them have no overlap with the
benchmark. Windows are therefore fingerprinted only if they contain enough benchmark shingles to
pass verification against some item of their length. This prefilter does not change the results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageworth.llm.columns import bind, indices, text_or_empty
from pageworth.llm.corpus import Corpus
from pageworth.llm.simhash import simhash, within_radius
from pageworth.operators.lookups import broadcast_if_small, look_up
from pageworth.runtime import materialize, materialize_result

# Tolerance for comparing sums of weight shares, so that rounding error never drops a window.
_EPSILON = 1e-9
# The benchmark's Bloom filter has at most this many 64-bit words, so it can always be broadcast.
_FILTER_WORDS = 2**20
# The Unicode blocks of scripts without spaces between words: Thai, Lao, Tibetan, Myanmar, Khmer,
# Japanese kana and CJK ideographs.
_UNSPACED_SCRIPTS = (
    r"\u0E00-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
    r"\x{20000}-\x{323AF}"
)
_WORD = (
    rf"[A-Z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]]+|[\p{{L}}\p{{M}}\p{{N}}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document window to a benchmark item.

    Attributes:
        width: words per shingle; a shorter item is one shingle. Words are case-insensitive runs of
            letters and digits, or single characters in scripts without spaces.
        similarity: the minimum weighted Jaccard similarity of window and item shingle sets.
            Shingles are weighted by inverse item frequency, so a shared preamble counts little.
            By default an item of 14 words still matches with any one of them changed.
        radius: the maximum Hamming distance between the 64-bit fingerprints. It is 0 for exact
            duplicates, and about five for texts with one word in twenty changed.
        evidence: the minimum number of shared shingles, unless the window has all of the item's.
            This stops a short question from matching another that only shares its prefix.
    """

    width: int = 3
    similarity: float = 0.6
    radius: int = 11
    evidence: int = 8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "width must be positive, and similarity above 0 and at most 1"
            )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document and each of the `items` (`item_id`, `text`) it contains.

    The columns are `doc_id`, `item_id`, and for the most similar window its zero-based
    `first_word`, its `n_words`, the fingerprint `distance` and the `similarity`. Ties go to the
    earliest window. A document shorter than an item is compared whole, and a longer one at every
    word offset, whatever its length.

    Every exact quote is found, even of a single word. Null texts and texts without words match
    nothing, on either side. Items with a null id are dropped, duplicate items count once, and
    multiple texts with the same id are versions of that item. Null and duplicate document ids are
    handled as described in `Corpus`. Other columns are ignored, and empty input returns no rows.
    """
    return _materialize_leaks(Corpus(docs), items, config)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the documents for which `find_leaks` finds no match, unchanged."""
    corpus = Corpus(docs)
    leaks = broadcast_if_small(_materialize_leaks(corpus, items, config))
    return corpus.docs.join(
        leaks, corpus.docs["doc_id"] == leaks["doc_id"], "left_anti"
    )


class _BenchmarkIndex:
    """Materialized lookup tables for the benchmark items. `length` is measured in words.

    Attributes:
        widths: the distinct widths of the items' shingles, in words.
    """

    def __init__(self, items: DataFrame, width: int) -> None:
        versions = materialize(
            items.filter("item_id IS NOT NULL")
            .select("item_id", _words().alias("words"))
            .distinct()
            .withColumns({"version": F.xxhash64("words"), "length": F.size("words")})
        ).filter("length > 0")
        widths = F.collect_set(F.least("length", F.lit(width)))
        self._count, self.widths = versions.agg(
            F.count("*"), F.sort_array(widths)
        ).first()
        postings = _postings(versions, width)
        weight = self._weight(F.count("*")).alias("weight")
        self._weights = materialize(postings.groupBy("feature").agg(weight))
        self.items = materialize(self.fingerprints(postings))
        self.shares = materialize(
            self.items.select("length", "total", F.inline("weights"))
            .groupBy("shingle", "length")
            .agg(F.max(F.col("weight") / F.col("total")).alias("share"))
        )

    def screened(self, shingles: DataFrame) -> DataFrame:
        """Filter rows by `shingle` with the benchmark's Bloom filter, broadcast to avoid a shuffle.

        False positives are possible, but a shingle that occurs in an item is never dropped.
        """
        word_index = f"shingle & {_FILTER_WORDS - 1}"
        bitmask = " | ".join(
            f"(1L << int((shingle >> {shift}) & 63))" for shift in (40, 46, 52)
        )
        bloom_filter = self.shares.groupBy(F.expr(f"{word_index} AS word")).agg(
            F.expr(f"bit_or({bitmask}) bits")
        )
        might_contain = F.expr(f"({word_index}) = word AND ({bitmask}) & ~bits = 0")
        return shingles.join(F.broadcast(bloom_filter), might_contain).drop(
            "word", "bits"
        )

    def fingerprints(self, postings: DataFrame) -> DataFrame:
        """Compute each passage's `fingerprint`, `total` shingle weight and benchmark `weights`."""
        weighted = look_up(postings, self._weights, ["feature"], "left")
        shingle_weight = F.when(
            ~F.col("is_word"), F.coalesce("weight", self._weight(F.lit(1)))
        )
        known_shingle = (
            "if(is_word OR weight IS NULL, NULL, struct(feature AS shingle, weight))"
        )
        # Tied votes would make fingerprints similar, so add deterministic jitter to the weights.
        vote = "coalesce(if(is_word, weight + pmod(xxhash64(feature), 64), 0), 0)"
        return (
            weighted.withColumn("vote", F.expr(vote))
            .groupBy(postings.drop("feature", "is_word").columns)
            .agg(
                simhash("feature", "vote").alias("fingerprint"),
                F.sum(shingle_weight).alias("total"),
                F.expr(f"collect_list({known_shingle}) AS weights"),
            )
        )

    def _weight(self, item_frequency: Column) -> Column:
        """Return inverse item frequency in integer thousandths, so that sums are exact."""
        return F.ceil(1000 * F.log1p(self._count / item_frequency))


def _materialize_leaks(
    corpus: Corpus, items: DataFrame, config: MatchConfig
) -> DataFrame:
    def compute_leaks() -> DataFrame:
        benchmark = _BenchmarkIndex(items, config.width)
        windows = materialize(_window_fingerprints(corpus.texts, benchmark, config))
        return _best_matches(
            _find_candidate_pairs(windows, benchmark, config), benchmark, config
        )

    return materialize_result(items.sparkSession, compute_leaks)


def _window_fingerprints(
    texts: DataFrame, benchmark: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    candidates = materialize(_prefilter_windows(texts, benchmark, config))
    window_words = "explode(array(slice(words, first_word + 1, length))) AS words"
    windows = (
        texts.join(broadcast_if_small(candidates), "doc_id")
        .select("doc_id", "windows", _words().alias("words"))
        .select("doc_id", "words", F.inline("windows"))
        .selectExpr("doc_id", "first_word", "length", window_words)
        .withColumn("n_words", F.size("words"))
    )
    return benchmark.fingerprints(_postings(windows, config.width))


def _prefilter_windows(
    texts: DataFrame, benchmark: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Return each document's `windows` whose shingles could reach the similarity threshold.

    A window spans at most two adjacent buckets of its length, so isolated shingles are pruned by
    bucket before the rest are exploded into the windows that contain them.
    """
    words = F.col("words")
    position = F.col("at")
    widths = benchmark.widths or [config.width]
    hashes = [_shingle_hash(words, position, width, F.lit(width)) for width in widths]
    shingle = (
        hashes[0] if len(hashes) == 1 else F.explode(F.array_distinct(F.array(*hashes)))
    )
    shingles = (
        texts.select("doc_id", _words().alias("words"))
        .select(
            "doc_id",
            "words",
            F.explode(indices(F.size(words) - widths[0] + 1)).alias("at"),
        )
        .select(
            "doc_id", "at", F.size(words).alias("n_words"), shingle.alias("shingle")
        )
    )
    meets_threshold = F.col("reach") >= config.similarity - _EPSILON
    bucket_window = Window.partitionBy("doc_id", "length").orderBy(
        F.expr("at DIV length")
    )
    earliest_start = f"greatest(0, at - greatest(length - {config.width:d}, 0))"
    window_starts = (
        f"sequence({earliest_start}, greatest(0, least(at, n_words - length)))"
    )
    return (
        look_up(benchmark.screened(shingles), benchmark.shares, ["shingle"])
        .repartition("doc_id")
        .withColumn("reach", F.sum("share").over(bucket_window.rangeBetween(-1, 1)))
        .filter(meets_threshold)
        .withColumn("first_word", F.explode(F.expr(window_starts)))
        .groupBy("doc_id", "length", "first_word")
        .agg(F.sum("share").alias("reach"))
        .filter(meets_threshold)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("first_word", "length")).alias("windows"))
    )


def _find_candidate_pairs(
    windows: DataFrame, benchmark: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Pair each window with every item within the Hamming radius, deduplicating probes first."""
    probes = windows.selectExpr(
        "length", "fingerprint", "fingerprint AS probe"
    ).distinct()
    item_fingerprints = benchmark.items.select(
        "item_id", "version", "length", "fingerprint"
    )
    neighbors = materialize(
        within_radius(materialize(probes), item_fingerprints, config.radius, ["length"])
    )
    return look_up(
        windows.withColumnRenamed("fingerprint", "probe"),
        neighbors,
        ["length", "probe"],
    )


def _best_matches(
    candidates: DataFrame, benchmark: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    items = benchmark.items.selectExpr(
        "item_id",
        "version",
        "total AS item_total",
        "map_from_entries(weights) AS item_weights",
    )
    shared_weight = F.expr(
        "aggregate(shared, 0L, (so_far, shingle) -> so_far + item_weights[shingle])"
    )
    similarity = bind(
        shared_weight,
        lambda overlap: overlap / (F.col("total") + F.col("item_total") - overlap),
    )
    match_columns = ["first_word", "n_words", "distance", "similarity"]
    shared_shingles = (
        "explode(array(array_intersect(weights.shingle, map_keys(item_weights))))"
    )
    return (
        look_up(candidates, items, ["item_id", "version"])
        .withColumn("shared", F.expr(shared_shingles))
        .filter(f"size(shared) >= least(size(item_weights), {config.evidence:d})")
        .withColumn("similarity", similarity)
        .filter(F.col("similarity") >= config.similarity)
        .groupBy("doc_id", "item_id")
        .agg(F.min(F.struct(-F.col("similarity"), *match_columns)).alias("best"))
        .select("doc_id", "item_id", *(f"best.{name}" for name in match_columns))
    )


def _words() -> Column:
    """Tokenize the text in upper case, since lower case would not equate "ß" and "SS"."""
    return F.regexp_extract_all(F.upper(text_or_empty()), F.lit(_WORD), 0)


def _shingle_hash(words: Column, start: Column, width: int, length: Column) -> Column:
    """Hash `min(width, length)` words from `start`. The hash ignores the trailing nulls."""
    return F.xxhash64(
        *(
            F.when(length > offset, F.get(words, start + offset))
            for offset in range(width)
        )
    )


def _postings(passages: DataFrame, width: int) -> DataFrame:
    """Explode `words` into one row per distinct `feature`: a shingle, or a unigram if `is_word`."""
    words, length = F.col("words"), F.col("length")
    starts = indices(F.size(words) - F.least(length, F.lit(width)) + 1)
    features = F.create_map(
        F.lit(False),
        F.transform(starts, lambda start: _shingle_hash(words, start, width, length)),
        F.lit(True),
        F.transform(words, lambda word: F.xxhash64(F.lit(0), word)),
    )
    key_columns = passages.drop("words").columns
    features_by_type = passages.select(
        *key_columns, F.explode(features).alias("is_word", "features")
    )
    return features_by_type.select(
        *key_columns, "is_word", F.expr("explode(array_distinct(features)) AS feature")
    )
