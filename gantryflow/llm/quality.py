"""Quality rules with adaptive thresholds per language and source, using only Spark expressions.

Typical values vary: German words are longer than English ones, and Markdown sources contain many
symbols. Each metric is therefore summarised in a mergeable quantile sketch per language and
source, and a document is dropped if it lies far outside its group's quartiles. Unlike a percentile
cutoff, these outlier bounds (Tukey fences) remove nothing from a clean group.

The sketch is a DDSketch (Masson, Rim and Lee, 2019) stored as rows of counts in logarithmic
buckets. Sketches merge by adding counts, so a large source is distributed over many keys and the
fences do not depend on how the documents are partitioned.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    grouping_id,
    inline,
    least,
    length,
    lit,
    log,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gantryflow.llm.joins import skew_aware_lookup, join_document_results
from gantryflow.llm.text import WORD_PATTERN, split_words
from gantryflow.operators.histograms import (
    WEIGHT_COLUMN,
    build_histogram,
    weighted_percentile,
)
from gantryflow.sources.scratch import ScratchWorkspace, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP_DOCUMENTS = 100
FENCE_SPREADS = 3.0

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]+"
_REPEAT_WORDS = 3
_BUCKET_GROWTH = 1.01
_TAIL_FRACTION = 0.01
_POSITION_MASK = (1 << 31) - 1
# Grouping ids of the rollup levels: per language and source, per language, and overall.
_BY_SOURCE, _BY_LANGUAGE, _OVERALL = 0, 1, 3


@dataclass(frozen=True)
class QualityRule:
    """An upper bound on the ratio of two ``COUNT_COLUMNS``, plus a lower bound if ``two_sided``.

    ``least_spread`` is the minimum spread, in any group, for a text whose ``per`` count is at most
    ``short``. Without it, one symbol would reject a document from a source that rarely has any.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False
    short: int = MIN_WORDS

    def ratio(self) -> Column:
        """Return the ratio that this rule checks."""
        return try_divide(self.count, self.per)

    def chance_spread(self) -> Column:
        """Return the spread allowed for sampling noise, which shrinks as 1 / sqrt(text length)."""
        return self.least_spread * sqrt(
            self.short / greatest(self.per, lit(self.short))
        )


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.04),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.12, short=3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.12),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    spreads: float = FENCE_SPREADS,
    min_group: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Evaluate the quality rules for each row.

    Returns ``doc_id``, ``doc_key``, the ``COUNT_COLUMNS``, ``base_failed``, ``broken`` and
    ``kept``. A document fails the base check if it is null, empty, too short or mostly repetition.
    ``broken`` lists the rules whose ``fences`` it falls outside. It is kept if it passes the base
    check and every rule.

    Fences lie outside the quartiles by ``spreads`` times the larger of the group's spread and the
    text's ``chance_spread``, and are inclusive. A null ``lang`` or ``source`` is a regular group
    value, and duplicate rows get the same result.
    """
    content_hash = xxhash64("text").alias("content")
    counts = text_counts().alias("counts")
    with_counts = docs.select("doc_id", _key(), "lang", "source", content_hash, counts)
    metrics = materialize(
        with_counts.select("*", "counts.*").drop("counts"), "measures"
    )
    with_fences = skew_aware_lookup(
        metrics.drop("content").withColumn("group", _group_key()),
        fences(metrics, rules, min_group),
        "group",
    )
    violations = [when(_is_outlier(rule, spreads), rule.name) for rule in rules]
    return with_fences.select(
        "doc_id",
        "doc_key",
        *COUNT_COLUMNS,
        _fails_base_check().alias("base_failed"),
        array_compact(array(*violations)).alias("broken"),
    ).withColumn("kept", ~col("base_failed") & (size("broken") == 0))


def drop_low_quality(docs: DataFrame, **settings) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    rejected = evaluate_quality(docs, **settings).filter(~col("kept"))
    return join_document_results(docs, _key(), rejected, "left_anti").select("doc.*")


def sketches(metrics: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return each bucket's midpoint ``value`` and ``weight`` per ``lang``, ``source`` and ``rule``.

    The sketches cover all texts that pass the base check, deduplicated per group so that duplicates
    cannot skew the distribution. Estimated quantiles have a relative error of at most 0.5%.
    """

    def to_bucket(rule: QualityRule) -> Column:
        bucket_index = F.round(log(_BUCKET_GROWTH, rule.ratio()))
        value = coalesce(F.pow(_BUCKET_GROWTH, bucket_index), lit(0.0))
        return struct(lit(rule.name).alias("rule"), value.alias("value"))

    texts = (
        metrics.filter(~_fails_base_check())
        .select("lang", "source", "content", *COUNT_COLUMNS)
        .distinct()
    )
    buckets = texts.select("lang", "source", inline(array(*map(to_bucket, rules))))
    return build_histogram(buckets, *buckets.columns)


def fences(
    metrics: DataFrame, rules: Sequence[QualityRule], min_group: int
) -> DataFrame:
    """Compute the quartiles ``low`` and ``high`` and the ``spread`` per ``group`` and rule.

    The spread is the interquartile range. If that is below the rule's ``least_spread``, the range
    from the 1st to the 99th percentile is used, capped at ``least_spread`` so that outliers cannot
    mask themselves by widening the fences. A language and source group with fewer than
    ``min_group`` texts falls back to the merged sketches of its language, then of the corpus.
    """
    rollup_keys = [["lang", "source"], ["lang"], []]
    merged = (
        sketches(metrics, rules)
        .groupingSets(
            [["rule", "value", *keys] for keys in rollup_keys],
            "rule",
            "value",
            *rollup_keys[0],
        )
        .agg(grouping_id().alias("level"), F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
    )
    group_stats = merged.groupBy("level", "lang", "source").agg(
        (F.sum(WEIGHT_COLUMN) / len(rules)).alias("size"),
        struct(*(_outlier_bounds(rule).alias(rule.name) for rule in rules)).alias(
            "fences"
        ),
    )
    level = col("level")
    is_large = col("size") >= min_group
    with ScratchWorkspace(metrics.sparkSession) as workspace:
        group_stats = workspace.store(group_stats, "sketches")
        by_source = group_stats.filter((level == _BY_SOURCE) & is_large).select(
            _group_key(), "fences"
        )
        by_language = group_stats.filter((level == _BY_LANGUAGE) & is_large).select(
            "lang", "fences"
        )
        overall = group_stats.filter(level == _OVERALL).select("fences").scalar()
        resolved = (
            metrics.groupBy(_group_key(), "lang")
            .agg(F.count("*").alias("uses"))
            .join(by_source.toDF("group", "own"), "group", "left")
            .join(
                by_language.toDF("of", "wider"),
                col("lang").eqNullSafe(col("of")),
                "left",
            )
            .select("group", "uses", coalesce("own", "wider", overall).alias("fences"))
        )
        return materialize(resolved.select("group", "uses", "fences.*"), "fences")


def text_counts(text: Column | str = "text") -> Column:
    """Compute the ``COUNT_COLUMNS`` of a text as a struct.

    ``n_lines`` counts lines containing a word and ``n_dup_lines`` those that repeat an earlier one.
    ``n_repeat_words`` counts the words covered by word trigrams that occur more than once.
    """
    text = coalesce(text, lit(""))
    word_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column, lines: Column) -> Column:
        values = (
            size(words),
            length(concat_ws("", words)),
            length(concat_ws("", regexp_extract_all(text, lit(_SYMBOL_PATTERN), 0))),
            size(lines),
            size(lines) - size(array_distinct(lines)),
            _count_repeated_words(words),
        )
        return struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(COUNT_COLUMNS, values)
            )
        )

    return _evaluate_once(
        split_words(text),
        lambda words: _evaluate_once(
            word_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Find candidates by hash, then sort only those by text."""

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + shift) for shift in range(_REPEAT_WORDS)]

    def get_hash_bits(entry: Column) -> Column:
        return entry.bitwiseAND(~_POSITION_MASK)

    def to_ngram_struct(entry: Column) -> Column:
        start = entry.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("run"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _REPEAT_WORDS)
    hashed = transform(
        starts, lambda start: get_hash_bits(xxhash64(*get_ngram(start))) + start
    )
    candidates = transform(
        _filter_duplicate_keys(hashed, get_hash_bits), to_ngram_struct
    )
    covered_positions = transform(
        _filter_duplicate_keys(candidates, lambda entry: entry["run"]),
        lambda entry: array(
            *(entry["start"] + shift for shift in range(_REPEAT_WORDS))
        ),
    )
    count = size(array_distinct(flatten(covered_positions)))
    return when(size(words) > _REPEAT_WORDS, count).otherwise(0)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the array entries whose key occurs more than once. Entries must sort by key first."""

    def keep_duplicates(ordered: Column) -> Column:
        def matches_neighbour(entry: Column, i: Column) -> Column:
            return key(entry).isin(key(get(ordered, i - 1)), key(get(ordered, i + 1)))

        return F.filter(ordered, matches_neighbour)

    return _evaluate_once(sort_array(entries), keep_duplicates)


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses; a plain column may be inlined into each lambda."""
    return transform(array(value), body)[0]


def _outlier_bounds(rule: QualityRule) -> Column:
    value = when(col("rule") == rule.name, col("value"))
    quantiles = weighted_percentile(
        value, [_TAIL_FRACTION, 0.25, 0.75, 1 - _TAIL_FRACTION]
    )
    lower_tail, q1, q3, upper_tail = (quantiles[i] for i in range(4))
    spread = greatest(q3 - q1, least(upper_tail - lower_tail, lit(rule.least_spread)))
    return struct(q1.alias("low"), q3.alias("high"), spread.alias("spread"))


def _is_outlier(rule: QualityRule, spreads: float) -> Column:
    fence = col(rule.name)
    margin = spreads * greatest(fence["spread"], rule.chance_spread())
    lower_bound = fence["low"] - margin if rule.two_sided else lit(0.0)
    return ~rule.ratio().between(lower_bound, fence["high"] + margin)


def _fails_base_check() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def _group_key() -> Column:
    return to_json(array("lang", "source")).alias("group")


def _key() -> Column:
    return xxhash64("doc_id", "text", _group_key()).alias("doc_key")
