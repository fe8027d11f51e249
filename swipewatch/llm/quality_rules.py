"""Quality rules: text statistics, two fixed rules, and a decision list learned from labelled documents.

All corpus-wide processing uses Spark SQL expressions, evaluated row by row without a shuffle.
Only the statistics of a bounded labelled sample are collected to the driver for training.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from swipewatch.llm.corpus import sample_labelled_documents
from swipewatch.llm.rows import let, restore_columns, stash_columns

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# Features available to learned rules: each signal is a (numerator, denominator) pair of statistics.
# Mean word length is deliberately excluded because it reflects language rather than quality.
SIGNALS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "echo_share": ("n_echoes", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

# When ranking candidate rules, rejecting one good document costs as much as missing this many bad ones.
_FALSE_REJECT_COST = 6
_SPACE = r"\x20\x09-\x0D"
_SYMBOL = r"[#*$%&|<>]"


def _filter_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The items must sort primarily by that key."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                *(key(get(ordered, i + step)) for step in (-1, 1))
            ),
        )

    return let(sort_array(items), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window (word n-gram) that occurs more than once.

    Duplicates are found by sorting: first by window hash, then by text for the few windows with matching hashes.
    """

    def resolve_window(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(2**32 - 1).cast("int")
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def hash_windows(word_hashes: Column) -> Column:
        def combine_hashes(first_hash: Column, start: Column) -> Column:
            shifted = (
                shiftleft(get(word_hashes, start + offset), offset)
                for offset in range(1, WINDOW_WORDS)
            )
            return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted, first_hash)

        return transform(F.slice(word_hashes, 1, n_windows), combine_hashes)

    def count_from_hashes(hashes: Column) -> Column:
        packed_hashes = transform(
            hashes,
            lambda value, start: shiftleft(value.cast("long"), 32).bitwiseOR(start),
        )
        candidates = transform(
            _filter_duplicates(packed_hashes, lambda item: shiftright(item, 32)),
            resolve_window,
        )
        starts = sort_array(
            _filter_duplicates(candidates, lambda window: window["text"])["start"]
        )
        return when(F.size(array_distinct(hashes)) == n_windows, 0).otherwise(
            let(starts, count_covered_words)
        )

    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    window_hashes = let(transform(words, lambda word: F.hash(word)), hash_windows)
    return when(n_windows < 2, 0).otherwise(let(window_hashes, count_from_hashes))


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add statistics computed over the full ``text``. All are 0 for a null or empty text.

    ``n_words`` counts the words, split on ASCII whitespace, and ``word_chars`` their characters. ``n_symbols`` and
    ``n_capitals`` count symbols and uppercase letters. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words in five-word windows that occur more
    than once, and ``n_echoes`` the words equal to the preceding word.
    """
    text = coalesce("text", lit(""))
    words, lines = col("words"), col("lines")
    tokenized = stash_columns(
        documents,
        array_remove(F.split(text, f"[{_SPACE}]"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias(
            "lines"
        ),
        "text",
    )
    statistics = {
        "n_words": F.size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_echoes": F.size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    }
    return restore_columns(
        tokenized, **{name: value.cast("long") for name, value in statistics.items()}
    )


def _signal(name: str) -> Column:
    numerator, denominator = SIGNALS[name]
    return col(numerator) / greatest(denominator, lit(1))


@dataclass(frozen=True)
class Condition:
    """A threshold test on a signal: ``>`` if ``above`` is true, otherwise ``<=``."""

    signal: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.signal} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        """Evaluate the condition on the signal's values."""
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules, each a conjunction of conditions. A document that matches no rule is kept."""

    rules: tuple[Rule, ...]

    def descriptions(self) -> list[str]:
        """Return a human-readable description of each rule."""
        return [" and ".join(map(str, rule)) for rule in self.rules]

    def first_match(self) -> Column:
        """Build a ``CASE`` over the statistics that returns the first matching rule's description, or null."""
        case = when(lit(False), lit(""))
        for rule, description in zip(self.rules, self.descriptions(), strict=True):
            predicate = lit(True)
            for condition in rule:
                predicate &= condition.holds(_signal(condition.signal))
            case = case.when(predicate, description)
        return case


def _coverage_mask(rule: Sequence[Condition], examples: np.ndarray) -> np.ndarray:
    return np.all(
        [condition.holds(examples[condition.signal]) for condition in rule], axis=0
    )


def _best_condition(examples: np.ndarray, signals: Iterable[str]) -> Condition | None:
    """Return the condition with the highest FOIL gain, trying every midpoint between adjacent observed values."""
    n_total = len(examples)
    n_bad = examples["bad"].sum()
    best, best_gain = None, 1e-9
    for signal in signals:
        values, bins = np.unique(examples[signal], return_inverse=True)
        below = np.bincount(bins).cumsum()[:-1]
        bad_below = np.bincount(bins, examples["bad"]).cumsum()[:-1]
        for above, covered, bad_covered in (
            (True, n_total - below, n_bad - bad_below),
            (False, below, bad_below),
        ):
            gains = bad_covered * np.log2(
                np.maximum(bad_covered, 1) / covered * n_total / n_bad
            )
            if gains.max(initial=0) > best_gain:
                split = gains.argmax()
                best = Condition(signal, above, float(values[split : split + 2].mean()))
                best_gain = gains[split]
    return best


def _grow_rule(examples: np.ndarray, first_signal: str) -> Rule:
    """Add conditions until the rule covers only bad examples or cannot be improved."""
    rule, signals = [], [first_signal]
    while 0 < examples["bad"].sum() < len(examples) and (
        condition := _best_condition(examples, signals)
    ):
        rule.append(condition)
        examples = examples[_coverage_mask([condition], examples)]
        signals = SIGNALS
    return tuple(rule)


def _score_rule(rule: Rule, examples: np.ndarray, cost: int = 1) -> int:
    """Return the number of bad examples the rule covers, minus ``cost`` for each good example it covers."""
    is_bad = examples["bad"][_coverage_mask(rule, examples)]
    return int(is_bad.sum()) - cost * int((~is_bad).sum())


def _prune_rule(rule: Rule, examples: np.ndarray) -> Rule:
    """Keep the shortest prefix with the best score on held-out examples, and drop conditions implied by a later one."""
    best_prefix = max(
        (rule[:size] for size in range(1, len(rule) + 1)),
        key=partial(_score_rule, examples=examples),
    )
    return tuple(
        {
            (condition.signal, condition.above): condition for condition in best_prefix
        }.values()
    )


def fit_decision_list(examples: np.ndarray, min_score: int) -> DecisionList:
    """Fit a decision list by sequential covering, from records with the ``SIGNALS`` fields and a ``bad`` label.

    Each iteration selects the best rule and removes the examples it covers. One candidate per signal is grown on
    two thirds of each class and pruned on the rest. Growing only the highest-gain candidate would favour a signal
    that is weakly correlated with several defects, at the cost of rejecting good documents.
    """
    examples = examples[np.argsort(examples["bad"], kind="stable")]
    rules = []
    while True:
        grow_set, prune_set = np.delete(examples, np.s_[2::3]), examples[2::3]
        candidates = (
            _prune_rule(rule, prune_set)
            for signal in SIGNALS
            if (rule := _grow_rule(grow_set, signal))
        )
        validated = (rule for rule in candidates if _score_rule(rule, prune_set) >= 0)
        eligible = [
            rule
            for rule in validated
            if _score_rule(rule, examples) >= min_score * len(rule)
        ]
        if not eligible:
            return DecisionList(tuple(rules))
        rules.append(
            max(
                eligible,
                key=partial(_score_rule, examples=examples, cost=_FALSE_REJECT_COST),
            )
        )
        examples = examples[~_coverage_mask(rules[-1], examples)]


def learn_rules(
    documents: DataFrame, labels: DataFrame, max_rows: int = 10_000, min_score: int = 3
) -> DecisionList:
    """Learn rules that reject documents whose ``quality`` label is 0, from at most ``max_rows`` labelled documents.

    A rule must reject at least ``min_score`` more bad documents than good ones per condition. The list is empty
    unless both classes are present. Ties between rules are broken by the order of ``SIGNALS``.
    """
    sample = with_statistics(sample_labelled_documents(documents, labels, max_rows))
    rows = sorted(
        sample.select("draw", col("quality") == 0, *map(_signal, SIGNALS)).collect()
    )
    fields = [
        ("draw", np.int64),
        ("bad", bool),
        *((signal, float) for signal in SIGNALS),
    ]
    return fit_decision_list(np.array([tuple(row) for row in rows], fields), min_score)


def apply_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``kept`` and ``rule``, the first matching learned rule.

    A text fails the base rules if it has fewer than ten words (including null or empty text) or over 20% of its
    words are in repeated windows. It is kept if it passes them and matches no learned rule. Each row is evaluated
    independently on its full text. Duplicate rows are preserved, and empty input gives empty output.
    """
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    rule = rules.first_match()
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }
    return with_statistics(documents).withColumns(result_columns)
