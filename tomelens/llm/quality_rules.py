"""Quality filtering by weak supervision, using native Spark expressions.

Each rule votes for or against a text, or abstains. Expectation-maximization estimates each rule's
accuracy from the agreement between votes, without any labels. A text is then scored by its
posterior probability of being good, so that a single unreliable rule cannot reject it.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    exp,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tomelens.llm.frames import (
    TEXT_KEY,
    join_on_text_key,
    let,
    stage,
    text_key,
    anti_join_on_text_key,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 5

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "with", "was"),
    *("der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein"),
    *("de", "la", "le", "et", "les", "des", "un", "une", "du", "est", "dans"),
    *("el", "que", "y", "en", "los", "las", "del", "se", "por", "con", "una"),
)


class Rule(NamedTuple):
    """Labeling rule with SQL conditions on the :func:`compute_text_metrics` columns. Abstains if neither holds."""

    name: str
    against: str
    in_favor: str = "false"

    def vote(self) -> Column:
        return when(expr(self.against), -1).when(expr(self.in_favor), 1).otherwise(0)


RULES = (
    Rule("length", against="n_words < 10"),
    Rule("repeated phrases", against="n_repeat_words > 0.2 * n_words"),
    Rule("repeated lines", against="n_dup_lines > 0.3 * n_lines"),
    Rule("symbols", against="n_symbols > 0.1 * n_words"),
    Rule(
        "stray marks",
        against="n_stray_marks > 0.2 * n_words",
        in_favor="n_stray_marks < 0.01 * n_words",
    ),
    Rule("capitals", against="n_capital_runs > 0.5 * n_words"),
    Rule("word length", against="word_chars not between 3 * n_words and 10 * n_words"),
    Rule(
        "stop words",
        against="n_stop_words + 1 < 0.04 * n_words",
        in_favor="n_stop_words > 0.1 * n_words",
    ),
    Rule(
        "sentences",
        against="n_ended_lines < 0.2 * n_lines",
        in_favor="n_ended_lines > 0.8 * n_lines",
    ),
)

# Hard filter: texts that match this condition are rejected regardless of the votes.
BASE_FAILURE = "n_words < 10 or 100 * n_repeat_words > 20 * n_words"


def _duplicate_elements(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. Elements must sort by their key first."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), filter_adjacent_duplicates)


def _word_ngrams(words: Column) -> Column:
    """Return each n-gram of ``_REPEAT_WINDOW`` words as a string."""
    count = greatest(size(words) - _REPEAT_WINDOW + 1, lit(0))
    return arrays_zip(
        *(F.slice(words, offset + 1, count) for offset in range(_REPEAT_WINDOW))
    ).cast("array<string>")


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    If there are duplicates, n-grams are first sorted as integers, with a hash in the high bits and the
    position in the low bits. Only those that share a hash are then sorted as strings.
    """

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(ngrams[start].alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    packed_ngrams = transform(
        ngrams, lambda ngram, start: shiftleft(xxhash64(ngram), 32) + start
    )
    candidates = _duplicate_elements(
        packed_ngrams, lambda packed: shiftright(packed, 32)
    )
    repeated = _duplicate_elements(
        transform(candidates, unpack_ngram), lambda candidate: candidate["window"]
    )
    all_distinct = size(array_distinct(ngrams)) == size(ngrams)
    return when(all_distinct, 0).otherwise(
        let(sort_array(repeated["start"]), count_covered_words)
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's text key and the metrics that rules can refer to. Blank lines are not counted."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_ended_lines": size(
            F.filter(
                lines, lambda line: line.rlike(r"(?s)\A.*+(?<=[.!?][\"')\s]{0,3})")
            )
        ),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(*STOP_WORDS))),
        "n_capital_runs": regexp_count(text, lit("[A-Z]{2,}")),
        "n_stray_marks": regexp_count(
            text, lit(r"\p{Punct}(?:\p{Punct}++|(?<!\S.)(?!\S))")
        ),
    }
    return (
        docs.select(text_key(), coalesce(text, lit("")).alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(_WORD_PATTERN), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        )
        .withColumn("windows", _word_ngrams(words))
        .select(
            TEXT_KEY,
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """Weak supervision model: the fraction of good texts and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    # Prior mean and initial value of every estimate, and the prior's weight as a pseudo-count of texts.
    BELIEF = 0.8
    BELIEF_WEIGHT = 10
    # Clamp accuracies so that no rule is treated as always correct or has its votes inverted.
    ACCURACY_RANGE = (0.5, 0.995)

    @classmethod
    def fit(
        cls,
        pattern_counts: Mapping[tuple[int, ...], int],
        n_rules: int,
        tolerance: float = 1e-7,
    ) -> "LabelModel":
        """Run expectation-maximization on the number of texts per vote pattern."""
        model = cls(cls.BELIEF, (cls.BELIEF,) * n_rules)
        while True:
            prev_model = model
            model = model._improved(pattern_counts)
            if (
                math.dist(
                    (prev_model.good_share, *prev_model.accuracies),
                    (model.good_share, *model.accuracies),
                )
                < tolerance
            ):
                return model

    def _improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> "LabelModel":
        def smoothed_mean(weighted_probs: Sequence[tuple[int, float]]) -> float:
            weighted_sum = (
                sum(count * prob for count, prob in weighted_probs)
                + self.BELIEF * self.BELIEF_WEIGHT
            )
            return weighted_sum / (
                sum(count for count, _ in weighted_probs) + self.BELIEF_WEIGHT
            )

        posteriors = [
            (votes, count, 1 / (1 + math.exp(-self.log_odds(votes))))
            for votes, count in pattern_counts.items()
        ]
        accuracies = (
            smoothed_mean(
                [
                    (count, p_good if votes[i] > 0 else 1 - p_good)
                    for votes, count, p_good in posteriors
                    if votes[i]
                ]
            )
            for i in range(len(self.accuracies))
        )
        low, high = self.ACCURACY_RANGE
        good_share = smoothed_mean([(count, p_good) for _, count, p_good in posteriors])
        return LabelModel(
            good_share, tuple(min(high, max(low, accuracy)) for accuracy in accuracies)
        )

    def log_odds(self, votes: Sequence[int] | Sequence[Column]) -> float | Column:
        """Return the posterior log-odds that a text with these votes is good."""
        evidence = (
            vote * _log_odds(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return sum(evidence, _log_odds(self.good_share))


def fit_label_model(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the label model on all rows, collecting one count per vote pattern (at most ``3 ** len(rules)``)."""
    counts = metrics.groupBy(array(*(rule.vote() for rule in rules))).count().collect()
    return LabelModel.fit(
        dict(sorted((tuple(votes), count) for votes, count in counts)), len(rules)
    )


def _score_texts(
    docs: DataFrame, rules: Sequence[Rule], min_probability: float
) -> DataFrame:
    metrics = stage(compute_text_metrics(docs))
    log_odds = fit_label_model(metrics, rules).log_odds([rule.vote() for rule in rules])
    return (
        metrics.distinct()
        .withColumns(
            {
                "base_failed": expr(BASE_FAILURE),
                "quality_probability": 1 / (1 + exp(-lit(log_odds))),
            }
        )
        .withColumn(
            "kept",
            ~col("base_failed") & (col("quality_probability") >= min_probability),
        )
    )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Add the :func:`compute_text_metrics` columns, ``base_failed``, ``quality_probability`` and the ``kept`` flag.

    A text is kept if it passes the hard filter and its probability is at least ``min_probability``. Null and
    empty texts fail the hard filter. Duplicate rows all count in the fit. Texts are not truncated, and each
    costs about as much as sorting its words. Output columns overwrite existing columns of the same name.
    """
    return join_on_text_key(docs, _score_texts(docs, rules, min_probability))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` flags as ``kept``, with their columns unchanged."""
    return anti_join_on_text_key(
        docs, _score_texts(docs, rules, min_probability).filter("not kept")
    )
