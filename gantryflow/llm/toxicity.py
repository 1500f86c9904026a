"""Toxicity scoring with a weighted lexicon.

Text is normalised, then a single Aho-Corasick pass matches lexicon terms and exception phrases as
whole words, and stems as word prefixes. Only the longest match at each start position counts, and
matches inside an exception are ignored. The remaining weights are summed and divided by the square
root of the word count, and this evidence e gives the score 1 - exp(-e). As a text gets longer, a
single insult therefore scores lower, while a constant rate of insults scores higher.
"""

import json
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    split,
    when,
    xxhash64,
)

from gantryflow.llm.folding import normalize_words
from gantryflow.llm.minhash import cluster_near_duplicates, signature
from gantryflow.llm.text import to_valid_text
from gantryflow.llm.workers import PerWorker, flat_map_rows, map_values
from gantryflow.sources.filesystem import read_text, write_text
from gantryflow.sources.scratch import ScratchWorkspace

THRESHOLD = 0.7
SAMPLE_PER_LABEL = 20_000

_LEXICON_FILE = "lexicon.json"
_MIN_WORDS = 25
_STEM_WILDCARD = "*"
_STEM_LENGTHS = range(5, 9)
# G-test critical values: p = 1e-3 for words and p = 1e-6 for stems.
_WORD_SIGNIFICANCE = 10.83
_STEM_SIGNIFICANCE = 23.93
_MIN_LIFT = 10
_FIT_STEPS = 200
# The prior weight of a new term, and the strength of the prior as a pseudo-count of toxic texts.
_NEW_TERM_WEIGHT = 12.0
_PRIOR_TEXTS = 2.0
# A term dominates co-occurring terms with at most this fraction of its toxic document frequency.
_COOCCURRENCE_RATIO = 1 / 3
# Sums of sample weights are rounded so that a cluster totals exactly one in any summation order.
_SAMPLE_WEIGHT_DIGITS = 8


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases with positive ``weights``, and ``exceptions`` that suppress their matches.

    A term ending in ``*`` is a stem and matches any suffix. A single term of weight 12 gives a
    100-word text a score of 0.7.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()


# Initial English abusive terms, and benign phrases that would otherwise be false positives.
SEED_LEXICON = Lexicon(
    {
        "idiot": 8.0,
        "imbecile": 8.0,
        "moron": 8.0,
        "dumbass": 10.0,
        "asshole": 12.0,
        "shut up": 4.0,
        "go to hell": 10.0,
        "fuck you": 16.0,
        "piece of shit": 16.0,
        "kill yourself": 24.0,
    },
    (
        "idiot proof",
        "idiot savant",
        "shut up shop",
        "trash can",
        "trash bag",
        "take out the trash",
        "garbage collection",
        "soap scum",
        "pond scum",
        "clown fish",
        "circus clown",
    ),
)


class LexiconMatcher:
    """Finds the terms of a lexicon in texts."""

    def __init__(self, lexicon: Lexicon):
        weights = {
            _term_to_pattern(term): weight for term, weight in lexicon.weights.items()
        }
        self.terms = [term for term in weights if term.strip()]
        self.weights = [weights[term] for term in self.terms]
        self._automaton = ahocorasick.Automaton()
        for term_id, term in enumerate(self.terms):
            self._automaton.add_word(term, (len(term), term_id))
        for phrase in map(_term_to_pattern, lexicon.exceptions):
            self._automaton.add_word(phrase, (len(phrase), None))
        self._automaton.make_automaton()

    def rates(self, text: str) -> dict[int, float]:
        """Return length-normalised counts by term index, excluding matches inside exceptions."""
        if not self.terms:
            return {}
        words = normalize_words(text)
        matches = self._automaton.iter(f" {' '.join(words)} ")
        # Sort by start, longest first, so that an exception precedes every match it contains.
        spans = sorted(
            (end - length, -end, term_id) for end, (length, term_id) in matches
        )
        counts = Counter()
        exception_end = -1
        last_start = None
        for start, negated_end, term_id in spans:
            if term_id is None:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end and start != last_start:
                counts[term_id] += 1
            last_start = start
        scale = math.sqrt(max(len(words), _MIN_WORDS))
        return {term_id: count / scale for term_id, count in counts.items()}

    def score(self, text: str) -> float:
        """Return a toxicity score from 0 (no matching terms) to 1."""
        evidence = sum(
            self.weights[term_id] * rate for term_id, rate in self.rates(text).items()
        )
        return 1 - math.exp(-evidence)


def toxicity_score(
    lexicon: Lexicon = SEED_LEXICON, text: Column | str = "text"
) -> Column:
    """Return the toxicity score of each text, from 0 to 1. Null and empty texts score 0."""
    matcher = PerWorker(LexiconMatcher, lexicon)
    return map_values(
        lambda value: matcher.get().score(value), "double", to_valid_text(text)
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Only a row's own text is scored."""
    return docs.filter(toxicity_score(lexicon) < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = SEED_LEXICON,
    sample_per_label: int = SAMPLE_PER_LABEL,
) -> Lexicon:
    """Extend a lexicon with words and stems that indicate toxic documents, and fit its weights.

    ``labels`` has ``doc_id`` and ``toxic``; values other than 0 and 1 are ignored. At most
    ``sample_per_label`` IDs per label are sampled by hash. Texts are deduplicated after
    normalisation, and each cluster of near-duplicates with the same label counts once. Every
    discriminative term is included in the fit. Returns ``seed_lexicon`` if either label has no
    examples.
    """
    label_samples = [
        labels.filter(col("toxic") == label)
        .select("doc_id", lit(bool(label)).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_per_label)
        for label in (0, 1)
    ]
    labelled = docs.select("doc_id", "text").join(
        broadcast(label_samples[0].union(label_samples[1])), "doc_id"
    )
    normalized = labelled.select(
        "toxic", map_values(_normalize_text, "string", to_valid_text()).alias("text")
    )
    with ScratchWorkspace(docs.sparkSession) as workspace:
        sample, label_counts = workspace.store_with(
            normalized.distinct().withColumn("example", monotonically_increasing_id()),
            "sample",
            toxic=count_if("toxic"),
            clean=count_if(~col("toxic")),
        )
        if not all(label_counts.values()):
            return seed_lexicon
        sample, num_toxic, num_clean = _with_sample_weights(sample)
        return _fit_weights(
            seed_lexicon,
            _find_discriminative_terms(sample, num_toxic, num_clean),
            sample,
        )


def save_lexicon(spark: SparkSession, lexicon: Lexicon, folder: str) -> None:
    """Save a lexicon to a folder as human-editable JSON, with terms sorted by descending weight."""
    weights = dict(sorted(lexicon.weights.items(), key=lambda entry: -entry[1]))
    content = {"weights": weights, "exceptions": lexicon.exceptions}
    write_text(
        spark, folder, _LEXICON_FILE, json.dumps(content, ensure_ascii=False, indent=2)
    )


def load_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Load a lexicon written by ``save_lexicon``."""
    content = json.loads(read_text(spark, f"{folder}/{_LEXICON_FILE}"))
    return Lexicon(content["weights"], tuple(content["exceptions"]))


def _with_sample_weights(sample: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the sample with a ``vote`` weight column, and the weighted toxic and clean counts.

    Near-duplicates with the same label share a total weight of one. Unweighted, they would make
    every ordinary word in their text look like a significant predictor of that label.
    """
    signature_table = sample.select(
        "toxic", "example", map_values(signature, "binary", "text")
    ).toArrow()
    is_toxic, example_ids, signatures = (
        column.to_numpy() for column in signature_table.columns
    )
    sample_weights = np.empty(len(example_ids))
    for label_mask in (is_toxic, ~is_toxic):
        cluster_ids = cluster_near_duplicates(signatures[label_mask].tolist())
        sample_weights[label_mask] = 1 / np.bincount(cluster_ids)[cluster_ids]
    weights_df = sample.sparkSession.createDataFrame(
        pa.table({"example": example_ids, "vote": sample_weights})
    )
    weighted_sample = sample.join(broadcast(weights_df), "example").select(
        "toxic", "example", "vote", "text"
    )
    return (
        weighted_sample,
        round(sample_weights[is_toxic].sum()),
        round(sample_weights[~is_toxic].sum()),
    )


def _find_discriminative_terms(
    sample: DataFrame, num_toxic: int, num_clean: int
) -> list[str]:
    """Return the terms that pass the G-test and have a high lift in toxic over clean texts.

    A stem pools a word's inflected forms, each of which may be too rare to be significant.
    """
    word = col("term")
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    toxic_weight = when(col("toxic"), col("vote")).otherwise(0.0)
    clean_weight = col("vote") - toxic_weight
    word_counts = (
        sample.withColumn("term", explode(array_distinct(split("text", " "))))
        .groupBy("term")
        .agg(
            F.sum(toxic_weight).alias("in_toxic"), F.sum(clean_weight).alias("in_clean")
        )
    )
    stems = (
        when(
            F.length(word) >= stem_length,
            concat(word.substr(1, stem_length), lit(_STEM_WILDCARD)),
        )
        for stem_length in _STEM_LENGTHS
    )
    sums = (
        F.round(F.sum(name), _SAMPLE_WEIGHT_DIGITS).alias(name)
        for name in ("in_toxic", "in_clean")
    )
    term_counts = (
        word_counts.withColumn("term", explode(array_compact(array(word, *stems))))
        .groupBy("term")
        .agg(*sums, F.count("*").alias("forms"))
    )

    def deviance(observed: Column, num_texts: int) -> Column:
        expected = (in_toxic + in_clean) * num_texts / (num_toxic + num_clean)
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = deviance(in_toxic, num_toxic) + deviance(in_clean, num_clean)
    is_significant = when(
        word.endswith(_STEM_WILDCARD),
        (col("forms") > 1) & (g_statistic >= _STEM_SIGNIFICANCE),
    ).otherwise(g_statistic >= _WORD_SIGNIFICANCE)
    discriminative = term_counts.filter(
        is_significant & (in_toxic / num_toxic >= _MIN_LIFT * in_clean / num_clean)
    )
    return sorted(row.term for row in discriminative.select("term").collect())


def _fit_weights(
    seed_lexicon: Lexicon, new_terms: list[str], sample: DataFrame
) -> Lexicon:
    """Fit term weights with a noisy-OR model: each match can independently make a text toxic.

    Expectation maximisation distributes responsibility for each toxic text among its terms. A
    gamma prior shrinks each weight towards its prior value, so all insults in a language with few
    examples keep their weight, even if a subset would be enough to explain those examples.
    """
    prior_weights = {
        **dict.fromkeys(new_terms, _NEW_TERM_WEIGHT),
        **seed_lexicon.weights,
    }
    matcher = PerWorker(LexiconMatcher, replace(seed_lexicon, weights=prior_weights))

    def compute_term_rates(text: str) -> tuple[np.ndarray, np.ndarray]:
        rates = matcher.get().rates(text)
        return np.fromiter(rates, np.int32), np.fromiter(rates.values(), np.float64)

    matches = flat_map_rows(
        sample, compute_term_rates, ["text"], "term int, rate double"
    ).toArrow()
    is_toxic, example_ids, sample_weights, term_ids, term_rates = (
        column.to_numpy() for column in matches.columns
    )
    terms = matcher.get().terms
    prior = np.array(matcher.get().weights)
    exposure = np.bincount(term_ids, sample_weights * term_rates, len(terms))
    example_ids = np.unique(example_ids[is_toxic], return_inverse=True)[1]
    sample_weights = sample_weights[is_toxic]
    term_ids = term_ids[is_toxic]
    term_rates = term_rates[is_toxic]
    is_new = ~np.isin(terms, LexiconMatcher(seed_lexicon).terms)
    prior[
        is_new
        & _flag_cooccurring_terms(example_ids, sample_weights, term_ids, len(terms))
    ] = 0

    weights = prior
    for _ in range(_FIT_STEPS):
        evidence = weights[term_ids] * term_rates
        scores = -np.expm1(-np.bincount(example_ids, evidence))
        responsibilities = np.divide(
            evidence, scores[example_ids], out=evidence, where=evidence > 0
        )
        expected_counts = np.bincount(
            term_ids, sample_weights * responsibilities, len(terms)
        )
        weights = (
            prior * (expected_counts + _PRIOR_TEXTS) / (prior * exposure + _PRIOR_TEXTS)
        )
    rounded = zip(map(_pattern_to_term, terms), weights.round(2).tolist())
    return replace(
        seed_lexicon, weights={term: weight for term, weight in rounded if weight}
    )


def _flag_cooccurring_terms(
    example_ids: np.ndarray,
    sample_weights: np.ndarray,
    term_ids: np.ndarray,
    num_terms: int,
) -> np.ndarray:
    """Flag terms that appear in toxic texts only alongside a much more frequent term."""
    doc_freq = np.bincount(term_ids, sample_weights, num_terms).round(
        _SAMPLE_WEIGHT_DIGITS
    )[term_ids]
    max_doc_freq = np.zeros(example_ids.max(initial=0) + 1)
    np.maximum.at(max_doc_freq, example_ids, doc_freq)
    return (
        np.bincount(
            term_ids,
            doc_freq > _COOCCURRENCE_RATIO * max_doc_freq[example_ids],
            num_terms,
        )
        == 0
    )


def _normalize_text(text: str) -> str:
    return " ".join(normalize_words(text))


def _term_to_pattern(term: str) -> str:
    """Build a term's search pattern. Spaces mark word boundaries; stems have no trailing space."""
    return (
        f" {_normalize_text(term)}"
        if term.endswith(_STEM_WILDCARD)
        else f" {_normalize_text(term)} "
    )


def _pattern_to_term(pattern: str) -> str:
    return (
        pattern.strip() if pattern.endswith(" ") else pattern.strip() + _STEM_WILDCARD
    )
