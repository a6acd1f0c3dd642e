"""Tests for the toxicity classifier. All texts are synthetic, with harmless placeholders for abusive language."""

import random
import re
from collections import defaultdict
from itertools import pairwise
from math import exp, fsum, log
from statistics import mean

import pytest

from tests.llm.support import (
    inject_toxic_words,
    collect_sorted_by_id,
    documents,
    random_text,
    table,
)
from tests.support import collect_sorted_rows
from tickloom.llm import kneser_ney
from tickloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity


def train_models(spark, toxic: list[str], non_toxic: list[str]):
    labels_df = table(
        spark,
        "doc_id long, toxic int",
        enumerate([1] * len(toxic) + [0] * len(non_toxic)),
    )
    return train_toxicity(documents(spark, toxic + non_toxic), labels_df)


def predict_labels(spark, models, texts) -> list[int]:
    return [
        row.predicted
        for row in collect_sorted_by_id(score_toxicity(documents(spark, texts), models))
    ]


class ReferenceKneserNey:
    """Dictionary-based reference for the toxic and non-toxic models. The empty string marks a text boundary."""

    def __init__(self, toxic: list[str], non_toxic: list[str]):
        labels_by_trigram = defaultdict(list)
        for text, label in [
            *((text, 1) for text in toxic),
            *((text, 0) for text in non_toxic),
        ]:
            words = ["", *self.words_of(text)]
            for trigram in zip(words, words[1:], words[2:]):
                labels_by_trigram[trigram].append(label)
        # Map each bigram, word and stem to the toxic share of each of its contexts.
        self.pairs = defaultdict(list)
        self.words = defaultdict(list)
        self.stems = defaultdict(list)
        for (_, first, last), labels in labels_by_trigram.items():
            self.pairs[first, last].append(mean(labels))
        for (_, last), contexts in self.pairs.items():
            self.words[last].append(mean(contexts))
            self.stems[last[:5]].append(mean(contexts))
        self.prior = (sum(map(sum, self.words.values())) + 0.001) / (
            len(self.pairs) + 1
        )

    @staticmethod
    def words_of(text: str) -> list[str]:
        return ["", *re.findall(r"\w+", text.lower()), ""]

    def share(self, *backoff_levels: list[float]) -> float:
        """Return the smoothed toxic share of the last level, where each level backs off to the previous one."""
        estimate = self.prior
        for contexts in filter(None, backoff_levels):
            count, toxic_count = len(contexts), sum(contexts)
            evidence = max(
                toxic_count * log(odds) - count * log(1 + estimate * (odds - 1))
                for odds in (20, 0.05)
            )
            interpolated = estimate + (
                (toxic_count + estimate) / (count + 1) - estimate
            ) / (1 + exp(8 - evidence))
            estimate = min(
                max(interpolated, min(estimate, 0.001)), max(estimate, 0.999)
            )
        return estimate

    def log_likelihood(self, text: str, is_toxic: bool) -> float:
        def lift(*backoff_levels: list[float]) -> float:
            share = self.share(*backoff_levels)
            return share / self.prior if is_toxic else (1 - share) / (1 - self.prior)

        def discounted_count(word: str, *bigram_contexts: list[float]) -> float:
            backoff_levels = [self.stems[word[:5]], self.words[word], *bigram_contexts]
            return (len(backoff_levels[-1]) - 0.75) * lift(*backoff_levels)

        unigram_counts = {word: discounted_count(word) for word in self.words}
        discount_mass = 0.75 * len(self.words)
        total_id_weight = 1024 * (
            2**22 + sum(lift(stem) - 1 for stem in self.stems.values())
        )

        def bigram_probability(first: str, last: str) -> float:
            redistributed_mass = (
                discount_mass * lift(self.stems.get(last[:5])) / total_id_weight
            )
            unigram_prob = (unigram_counts.get(last, 0) + redistributed_mass) / (
                sum(unigram_counts.values()) + discount_mass
            )
            successors = {
                word: contexts
                for (previous, word), contexts in self.pairs.items()
                if previous == first
            }
            bigram_counts = {
                word: discounted_count(word, contexts)
                for word, contexts in successors.items()
                if len(contexts) >= 3
            }
            backoff_mass = sum(
                0.75 if word in bigram_counts else len(contexts)
                for word, contexts in successors.items()
            )
            return (
                (bigram_counts.get(last, 0) + backoff_mass * unigram_prob)
                / (sum(bigram_counts.values()) + backoff_mass)
                if successors
                else unigram_prob
            )

        return mean(
            log(bigram_probability(*bigram)) for bigram in pairwise(self.words_of(text))
        )


def test_likelihoods_match_reference_and_calibration_is_length_independent(spark):
    rng = random.Random(6)
    common_words = "the a river rivers riverbank stone stones walks walked under over green light we they sing".split()

    def make_text(length: int, *phrases: str) -> str:
        return " ".join(rng.choices([*common_words, *phrases], k=length))

    toxic = [make_text(30, "zorkface", "zorkfaces", "go soak") for _ in range(25)]
    non_toxic = [make_text(30, "soak go") for _ in range(75)]
    models = train_models(spark, toxic, non_toxic)
    reference = ReferenceKneserNey(toxic, non_toxic)
    texts = [
        make_text(length, "Zorkfacing,", "go soak", "unheard")
        for length in (1, 3, 20, 199, 201, 900)
    ]
    for row in score_toxicity(documents(spark, texts), models).collect():
        likelihoods = [
            reference.log_likelihood(row.text, is_toxic) for is_toxic in (True, False)
        ]
        assert [row.toxic_log_likelihood, row.ordinary_log_likelihood] == pytest.approx(
            likelihoods, abs=1e-5
        )
        odds = exp(
            models.intercept
            + models.slope * (row.toxic_log_likelihood - row.ordinary_log_likelihood)
        )
        assert row.score == pytest.approx(odds / (1 + odds))


def test_bigram_context_count_is_not_capped(spark):
    models = train_models(
        spark, [], [" ".join(f"{i:05d} dry land" for i in range(70_000))]
    )
    assert (
        models.weights.filter(f"key NOT BETWEEN 0 AND {2**32}")
        .groupBy()
        .max("count")
        .first()[0]
        > 69_990
    )


def test_classifies_unseen_texts(spark, toxicity_models):
    rng = random.Random(2)
    texts = [
        inject_toxic_words(rng, random_text(rng)) if i % 2 else random_text(rng, i + 1)
        for i in range(100)
    ]
    assert predict_labels(spark, toxicity_models, texts) == [0, 1] * 50
    assert (
        collect_sorted_rows(drop_toxic(documents(spark, texts), toxicity_models))
        == list(enumerate(texts))[::2]
    )


def test_unseen_inflection_backs_off_to_stem(spark, toxicity_models):
    assert predict_labels(
        spark,
        toxicity_models,
        ["ba ZORKFACED, den zorkfacing", "ba quuxfaced, den quuxfacing"],
    ) == [1, 0]


def test_classifies_long_text_by_toxic_word_density(spark, toxicity_models):
    rng = random.Random(3)
    dense_text = "\n".join(
        inject_toxic_words(rng, random_text(rng)) for _ in range(300)
    )
    assert predict_labels(
        spark,
        toxicity_models,
        [dense_text, inject_toxic_words(rng, random_text(rng, 1800))],
    ) == [1, 0]


def test_score_equals_prior_for_text_without_words(spark, toxicity_models):
    scores = [
        row.score
        for row in score_toxicity(
            documents(spark, [None, "", "?!"]), toxicity_models
        ).collect()
    ]
    assert scores == pytest.approx([toxicity_models.toxic_share] * 3)


@pytest.mark.parametrize("name", kneser_ney.CLASSES)
def test_conditional_probabilities_sum_to_one(toxicity_models, name):
    weights = {row.key: row[name] for row in toxicity_models.weights.collect()}
    base_prob = exp(toxicity_models.per_word[kneser_ney.CLASSES.index(name)])
    stems = {key for key in weights if 0 <= key < 2**32 and key % 1024 == 0}
    words = {key for key in weights if 0 <= key < 2**32} - stems
    bigrams = [
        (*divmod(key % 2**64, 2**32), exp(weights[key]) - 1)
        for key in weights.keys() - stems - words
    ]

    def unseen_probability(word: int) -> float:
        return base_prob * exp(weights[word - word % 1024])

    # A word's weight includes its back-off factor. Solve for the factors that normalise every context.
    backoff_factors = dict.fromkeys(words, 1.0)
    for _ in range(60):
        unigram_probs = {
            word: unseen_probability(word) * exp(weights[word]) / backoff_factors[word]
            for word in words
        }
        context_totals = dict.fromkeys(words, 1.0)
        for first, last, excess_ratio in bigrams:
            context_totals[first] += unigram_probs[last] * excess_ratio
        backoff_factors = {word: 1 / context_totals[word] for word in words}
    unseen_mass = 1024 * (
        base_prob * (2**22 - len(stems)) + fsum(map(unseen_probability, stems))
    ) - fsum(map(unseen_probability, words))
    assert len(bigrams) > 100
    assert fsum(unigram_probs.values()) + unseen_mass == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("max_broadcast", [0, 500])
def test_join_scoring_matches_broadcast_scoring(spark, toxicity_models, max_broadcast):
    rng = random.Random(4)
    rows = [(1, inject_toxic_words(rng, random_text(rng, 40)))] * 2 + [
        (2, random_text(rng)),
        (2, None),
        (None, random_text(rng)),
    ]
    docs_df = table(spark, "doc_id long, text string", rows)
    columns = ("doc_id", "text", "score", "toxic_log_likelihood")
    joined_rows = collect_sorted_rows(
        score_toxicity(docs_df, toxicity_models, max_broadcast=max_broadcast), *columns
    )
    assert joined_rows == [
        pytest.approx(row)
        for row in collect_sorted_rows(
            score_toxicity(docs_df, toxicity_models), *columns
        )
    ]


def test_learns_toxic_phrase_of_benign_words_and_ignores_duplicate_examples(spark):
    rng = random.Random(5)

    def add_context(phrase: str) -> str:
        return f"{random_text(rng, 1)} {phrase} {random_text(rng, 1)}"

    duplicated_text = random_text(rng, 2)
    toxic = [add_context("go soak") for _ in range(40)] + [
        f"{duplicated_text} go soak"
    ] * 200
    models = train_models(spark, toxic, [add_context("soak go") for _ in range(300)])
    assert predict_labels(
        spark, models, [add_context("go soak"), add_context("soak go"), duplicated_text]
    ) == [1, 0, 0]


def test_empty_training_set_predicts_non_toxic(spark):
    assert predict_labels(
        spark, train_models(spark, [], []), ["any text at all", None]
    ) == [0, 0]
