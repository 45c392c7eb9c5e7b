"""Heuristic quality rules as a short-circuit cascade, using only Spark SQL.

A document is rejected by the first rule it fails, and later rules are skipped. Rule order affects
the cost but not which documents pass. Each rule is therefore timed on a sample, and rules are
ordered greedily by the number of remaining rows they reject per unit cost. The cost excludes
measures already computed for reporting, so a rule that uses only those has zero cost.
"""

import time
from collections.abc import Callable, Sequence
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import WORD, doc_id, let, positions, text, words
from quotemill.operators.rows import with_columns_evaluated_once
from quotemill.session import delete_materialized, materialize, spread

REPEAT_WIDTH = 5
# Lower bound on a timed rule's cost, as a fraction of the time to scan the sample.
_COST_FLOOR = 0.02


class Rule(NamedTuple):
    """Rejects rows whose measure is `below` or `above` a threshold, in percent of `per` if set."""

    name: str
    measure: str
    per: str | None = None
    below: int | None = None
    above: int | None = None

    def measures(self) -> set[str]:
        return {self.measure, self.per} - {None}

    def rejects(self, get_measure: Callable[[str], Column]) -> Column:
        value = get_measure(self.measure) * (100 if self.per else 1)
        denominator = get_measure(self.per) if self.per else F.lit(1)
        return (
            value < self.below * denominator
            if self.above is None
            else value > self.above * denominator
        )


class RuleEstimate(NamedTuple):
    """A rule's cost in seconds on the sample, and its rejection rate among rows that reach it."""

    rule: Rule
    seconds: float
    rejected: float


def _make_regex_counter(pattern: str) -> Callable[[Column, Column], Column]:
    return lambda content, _: F.regexp_count(content, F.lit(pattern))


def _non_blank_lines(content: Column) -> Column:
    return F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD))


def _count_duplicate_lines(content: Column, _: Column) -> Column:
    return let(
        _non_blank_lines(content),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _count_adjacent_repeats(_: Column, found: Column) -> Column:
    return F.size(
        F.filter(positions(F.size(found) - 1), lambda pos: found[pos] == found[pos + 1])
    )


def _count_repeated_words(_: Column, found: Column) -> Column:
    """Count words covered by duplicate n-grams, comparing strings only where hashes match."""

    def hash_ngrams(word_hashes: Column) -> Column:
        return F.transform(
            positions(F.size(word_hashes) - REPEAT_WIDTH + 1),
            lambda pos: F.xxhash64(
                *(word_hashes[pos + i] for i in range(REPEAT_WIDTH))
            ),
        )

    def count_covered_words(ngram_hashes: Column) -> Column:
        candidates = _find_duplicate_positions(
            positions(F.size(ngram_hashes)), lambda pos: ngram_hashes[pos]
        )
        starts = _find_duplicate_positions(
            candidates, lambda i: F.array_join(F.slice(found, i + 1, REPEAT_WIDTH), " ")
        )
        spans = F.transform(starts, lambda pos: F.sequence(pos, pos + REPEAT_WIDTH - 1))
        all_distinct = F.size(F.array_distinct(ngram_hashes)) == F.size(ngram_hashes)
        return F.when(all_distinct, 0).otherwise(
            F.size(F.array_distinct(F.flatten(spans)))
        )

    return let(
        let(F.transform(found, lambda word: F.xxhash64(word)), hash_ngrams),
        count_covered_words,
    )


def _find_duplicate_positions(
    indices: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the positions with duplicate keys, found by sorting and comparing adjacent keys."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return item["key"].isin(
                F.get(sorted_items, i - 1)["key"], F.get(sorted_items, i + 1)["key"]
            )

        return F.filter(sorted_items, is_duplicate)["at"]

    keyed = F.transform(
        indices, lambda pos: F.struct(key(pos).alias("key"), pos.alias("at"))
    )
    return let(F.sort_array(keyed), select_duplicates)


def _count_ellipsis_lines(content: Column, _: Column) -> Column:
    has_ellipsis = content.contains("...") | content.contains("…")
    return F.when(
        has_ellipsis, F.regexp_count(content, F.lit(r"(?m)(?:\.\.\.|…)$"))
    ).otherwise(0)


def _count_word_chars(_: Column, found: Column) -> Column:
    return F.length(F.array_join(found, ""))


# Each measure takes a text column and its array of words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, found: F.size(found),
    "word_chars": _count_word_chars,
    "n_lines": lambda content, _: F.size(_non_blank_lines(content)),
    "n_symbols": _make_regex_counter(r"[#*$%&|<>]"),
    "n_capitals": _make_regex_counter(r"\p{Lu}"),
    "n_digits": _make_regex_counter(r"\p{Nd}"),
    "n_cut_off_lines": _count_ellipsis_lines,
    "n_stutters": _count_adjacent_repeats,
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}

TOO_SHORT = Rule("too_short", "n_words", below=10)
REPEATED_PASSAGES = Rule("repeated_passages", "n_repeat_words", per="n_words", above=20)
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule("repeated_lines", "n_dup_lines", per="n_lines", above=50),
    Rule("stuttering", "n_stutters", per="n_words", above=30),
    Rule("symbols", "n_symbols", per="n_words", above=25),
    Rule("shouting", "n_capitals", per="word_chars", above=50),
    Rule("numbers", "n_digits", per="word_chars", above=50),
    Rule("cut_off_lines", "n_cut_off_lines", per="n_lines", above=30),
    Rule("tiny_words", "word_chars", per="n_words", below=200),
    Rule("endless_words", "word_chars", per="n_words", above=1500),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Order the rules to reduce evaluation cost, profiling on about `sample_rows` random rows."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    measures_df, get_measure = _with_measures(
        spread(docs.sample(fraction, seed=0)), report
    )
    sample = materialize(measures_df)

    def time_predicate(predicate: Column) -> float:
        query = sample.select(predicate, F.octet_length("content") + F.size("words"))
        start_time = time.perf_counter()
        query.write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    # Count outcomes first, which also warms up the code before it is timed.
    predicates = [rule.rejects(get_measure) for rule in rules]
    outcomes = sample.groupBy(F.array(*predicates).alias("broken")).count().collect()
    scan_seconds = min(time_predicate(F.lit(False)) for _ in range(2))
    min_cost = _COST_FLOOR * scan_seconds
    costs = [
        (
            0.0
            if rule.measures() <= set(report)
            else max(time_predicate(predicate) - scan_seconds, min_cost)
        )
        for rule, predicate in zip(rules, predicates)
    ]
    delete_materialized(sample)
    return order_rules(rules, costs, outcomes)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcomes: Sequence[tuple[list[bool], int]],
) -> list[RuleEstimate]:
    """Order the rules greedily by rejections per unit cost.

    Each outcome pairs per-rule failure flags with a row count. Zero-cost rules go first. Rules that
    reject no additional rows go last, cheapest first. Ties preserve the input order.
    """
    plan, remaining = [], list(range(len(rules)))
    while remaining:
        rejections = {
            i: sum(n for failed, n in outcomes if failed[i]) for i in remaining
        }
        best = max(
            remaining,
            key=lambda i: (rejections[i] / costs[i] if costs[i] else inf, -costs[i]),
        )
        n_input_rows = max(sum(n for _, n in outcomes), 1)
        plan.append(
            RuleEstimate(rules[best], costs[best], rejections[best] / n_input_rows)
        )
        remaining.remove(best)
        outcomes = [(failed, n) for failed, n in outcomes if not failed[best]]
    return plan


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Return `doc_id`, the `MEASURES` in `report`, and the first failed rule as `rejected_by`.

    `rejected_by` is null for documents that pass. Reported measures are computed once per row;
    others are computed only when the cascade reaches them. Words are split on ASCII whitespace.
    All measures are 0 for a null or empty text.
    """
    texts, get_measure = _with_measures(docs, report, doc_id())
    return texts.select(
        "doc_id", *report, _first_failed_rule(rules, get_measure).alias("rejected_by")
    )


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Plan a cascade on `docs` and return the documents that pass every rule."""
    ordered_rules = [estimate.rule for estimate in plan_cascade(docs, rules)]
    texts = _with_words(docs, F.struct("*").alias("row"))
    return texts.where(
        _first_failed_rule(ordered_rules, _measure_column).isNull()
    ).select("row.*")


def _with_words(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    texts = docs.select(*extra_cols, text().alias("content"))
    return with_columns_evaluated_once(texts, words=words(F.col("content")))


def _with_measures(
    docs: DataFrame, report: Sequence[str], *extra_cols: Column
) -> tuple[DataFrame, Callable[[str], Column]]:
    """Return the texts with the reported measures, and a function to get any measure by name."""
    texts = _with_words(docs, *extra_cols)
    if report:
        texts = with_columns_evaluated_once(
            texts, **{name: _measure_column(name) for name in report}
        )
    return texts, lambda name: F.col(name) if name in report else _measure_column(name)


def _measure_column(name: str) -> Column:
    return MEASURES[name](F.col("content"), F.col("words")).cast("long")


def _first_failed_rule(
    rules: Sequence[Rule], get_measure: Callable[[str], Column]
) -> Column:
    failures = (F.when(rule.rejects(get_measure), rule.name) for rule in rules)
    return F.coalesce(*failures, F.lit(None).cast("string"))
