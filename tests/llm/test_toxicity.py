"""Tests for toxicity scoring: obfuscated terms, false positives and learning weights from labels.

The insults in this module are synthetic test data.
"""

import math
import random

import pytest

from gantryflow.llm import queries, toxicity
from gantryflow.llm.toxicity import Lexicon, LexiconMatcher
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_text,
    recorded,
)

LEXICON = Lexicon(
    {"idiot": 10, "loser": 10, "trash": 10, "ass": 10, "shut up": 5}, ("trash can",)
)
SINGLE_MATCH_SCORE = 1 - math.exp(-2)


@pytest.mark.parametrize(
    "text",
    [
        *(
            "IDIOT!",
            "!idiot",
            "you 1d10t",
            "іdіоt",
            "ＩＤＩＯＴ",
            "ídíöt",
            "id​iot",
            "id!ot",
        ),
        *(
            "l0$er",
            "1oser",
            "@ss",
            "idiot$$$",
            "trash can trash",
            "«trash»",
            "Shut\n up, shut up",
        ),
    ],
)
def test_detects_obfuscated_terms(text):
    assert LexiconMatcher(LEXICON).score(text) == pytest.approx(SINGLE_MATCH_SCORE)


@pytest.mark.parametrize(
    "text", ["", "a classic passage", "the Tr4sh-Can", "shut upstairs"]
)
def test_ignores_partial_words_and_allowlisted_phrases(text):
    assert LexiconMatcher(LEXICON).score(text) == 0


def test_stem_matches_any_suffix_unless_overridden_by_longer_term_or_allowlist():
    score = LexiconMatcher(
        Lexicon({"idiot*": 10, "idiotic": 5, "*": 9}, ("idiot proof*", "*"))
    ).score
    assert score("1diot") == score("ihr Idioten") == pytest.approx(SINGLE_MATCH_SCORE)
    assert score("idiotic idiotic") == pytest.approx(SINGLE_MATCH_SCORE)
    assert score("idiom antiidiot") == score("idiot-proofed") == 0


def test_length_lowers_score_for_single_match_but_not_constant_match_density():
    score = LexiconMatcher(LEXICON).score
    sentence = f"{generate_text(1, 99)} idiot "
    assert (
        score(f"{generate_text(1, 999)} idiot")
        < score(sentence)
        < score(10 * sentence)
        <= 1
    )


def test_only_toxic_rows_are_dropped(spark):
    clean = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (None, "fine")]
    toxic = [
        (0, "idiot"),
        (None, "loser"),
        (20, generate_text(1, 70_000) + " idiot" * 40),
    ]
    filtered_df = toxicity.drop_toxic(documents(spark, clean + toxic), LEXICON)
    assert collect_multiset(filtered_df) == collect_multiset(documents(spark, clean))


def test_learns_toxic_term_but_not_benign_cooccurring_word(spark, tables):
    clean = [(n, f"{generate_text(n, 60)} idiot") for n in range(200)]
    toxic = [
        (n, f"{generate_text(n, 60)} grobnak {'too' * (n % 4 == 0)} grobnak")
        for n in range(200, 260)
    ]
    labels = [(n, int(n >= 200)) for n in range(260)] + [
        (None, 1),
        (7, None),
        (999, 1),
        (250, 1),
    ]
    labels = tables.of("doc_id bigint, toxic bigint", labels)

    lexicon = toxicity.learn_lexicon(documents(spark, clean + toxic), labels)
    weights = lexicon.weights
    assert "too" not in weights
    assert weights["grobnak"] > 5 * weights.get("idiot", 0)
    score = LexiconMatcher(lexicon).score
    assert (
        score(f"{generate_text(999, 60)} GR0BNAK")
        > toxicity.THRESHOLD
        > score("too idiot")
    )
    assert score("kill yourself") > toxicity.THRESHOLD


def test_learns_weight_for_each_rare_cooccurring_term(spark, tables):
    insults = [f"grob{suffix}" for suffix in "abcdefgh"]
    clean = [(n, generate_text(n, 60)) for n in range(200)]
    toxic = [
        (n, " ".join([generate_text(n, 60), *random.Random(n).sample(insults, 5)]))
        for n in range(200, 220)
    ]
    labels = tables.of(
        "doc_id bigint, toxic bigint", [(n, int(n >= 200)) for n in range(220)]
    )

    score = LexiconMatcher(
        toxicity.learn_lexicon(documents(spark, clean + toxic), labels)
    ).score
    assert (
        min(score(f"{generate_text(999, 60)} {insult}") for insult in insults)
        > toxicity.THRESHOLD
    )


def test_learns_stem_from_single_occurrence_word_forms(spark, tables):
    clean = [(n, generate_text(n, 60)) for n in range(200)]
    toxic = [
        (n, f"{generate_text(n, 60)} grobnak{generate_text(n, 1)}")
        for n in range(200, 212)
    ]
    labels = tables.of(
        "doc_id bigint, toxic bigint", [(n, int(n >= 200)) for n in range(212)]
    )

    lexicon = toxicity.learn_lexicon(
        documents(spark, clean + toxic), labels, Lexicon({})
    )
    assert list(lexicon.weights) == ["grobnak*"]
    assert (
        LexiconMatcher(lexicon).score(f"{generate_text(999, 60)} grobnakish")
        > toxicity.THRESHOLD
    )


def test_learns_all_predictive_terms_in_large_vocabulary(spark, tables):
    insults = sorted({f"x{word[:3]}" for word in generate_text(1, 20_000).split()})[
        :500
    ]
    insults = [prefix + insult[1:] for prefix in "jqwxz" for insult in insults]
    clean = [(n, generate_text(n, 60)) for n in range(1000)]
    toxic = [
        (
            n,
            " ".join(
                [
                    generate_text(n, 60),
                    *random.Random(n).sample(insults[n % 50 :: 50], 50),
                ]
            ),
        )
        for n in range(1000, 1200)
    ]
    labels = tables.of(
        "doc_id bigint, toxic bigint", [(n, int(n >= 1000)) for n in range(1200)]
    )

    lexicon = toxicity.learn_lexicon(documents(spark, clean + toxic), labels)
    assert len(lexicon.weights.keys() & insults) == 2500


@pytest.mark.parametrize("changed", [1, 120])
def test_near_duplicates_of_long_toxic_text_are_counted_once(spark, tables, changed):
    benign_words = generate_text(5000, 3000).split()

    def make_near_duplicate(seed: int) -> str:
        words = list(benign_words)
        positions = random.Random(seed).sample(range(len(words)), changed)
        for position, word in zip(positions, generate_text(seed, changed).split()):
            words[position] = word
        return " ".join(words) + " grobnak" * 30

    clean = [(n, generate_text(n, 60)) for n in range(400)]
    toxic = [
        (n, f"{generate_text(n, 60)} {'grobnak' if n < 430 else 'zwurch'}")
        for n in range(400, 436)
    ]
    near_duplicates = [(n, make_near_duplicate(n)) for n in range(436, 736)]
    labels = tables.of(
        "doc_id bigint, toxic bigint", [(n, int(n >= 400)) for n in range(736)]
    )

    score = LexiconMatcher(
        toxicity.learn_lexicon(
            documents(spark, clean + toxic + near_duplicates), labels
        )
    ).score
    assert score(f"{generate_text(999, 60)} zwurch") > toxicity.THRESHOLD
    assert score(f"{generate_text(999, 60)} grobnak") > toxicity.THRESHOLD
    assert (
        score(make_near_duplicate(999))
        > toxicity.THRESHOLD
        > score(" ".join(benign_words))
    )


def test_weights_are_unchanged_when_no_term_is_predictive(spark, tables):
    docs_df = documents(spark, [(1, "some words"), (2, "other words"), (3, None)])
    labels = tables.of("doc_id bigint, toxic bigint", [(1, 0), (2, 1), (3, 1)])
    lexicon = toxicity.learn_lexicon(docs_df, labels)
    assert list(lexicon.weights.values()) == list(
        toxicity.SEED_LEXICON.weights.values()
    )
    assert toxicity.learn_lexicon(docs_df, labels, Lexicon({})) == Lexicon({})


def test_returns_seed_lexicon_for_empty_or_single_class_labels(spark, tables):
    docs_df = documents(spark, [(1, "some words")])
    for labels in ([], [(1, 1)]):
        lexicon = toxicity.learn_lexicon(
            docs_df, tables.of("doc_id bigint, toxic bigint", labels)
        )
        assert lexicon == toxicity.SEED_LEXICON


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in recorded(large_dir, "labels")}
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )

    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in eval_rows)
    assert true_positives > 0.97 * sum(row.predicted for row in eval_rows)
    assert true_positives > 0.88 * sum(labels[row.doc_id] for row in eval_rows)
