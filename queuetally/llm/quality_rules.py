"""Heuristic quality rules, kept in a ledger so that changing a policy never reads the texts again.

``build_ledger`` measures each text once and sets one bit for every rule that it fails. A ``Policy``
is a pair of masks over those bits, and ``ablations`` tells from the bit patterns alone what each rule
costs. Everything is a built-in expression, and no text or word is shuffled.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from queuetally.llm.corpus import WORD_PATTERN

# When a text fails each rule. A rule's place is its bit in stored ledgers, so new rules go at the end.
QUALITY_RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_upper > 50 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "mostly_digits": "100 * n_digits > 30 * word_chars",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}

_PHRASE_WORDS = 3


def build_rule_mask(rules: Iterable[str]) -> int:
    """The bits of the named rules; an unknown name is a ``ValueError``."""
    return sum({1 << list(QUALITY_RULES).index(rule) for rule in rules})


@dataclass(frozen=True)
class QualityPolicy:
    """A text is kept if it fails no ``fatal`` rule and at most ``tolerated`` of the ``minor`` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """The verdict on a column of failure bits."""
        n_minor = bit_count(failures.bitwiseAND(build_rule_mask(self.minor)))
        return (failures.bitwiseAND(build_rule_mask(self.fatal)) == 0) & (
            n_minor <= self.tolerated
        )


BASE_POLICY = QualityPolicy(version=1, fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    version=2,
    fatal=(*BASE_POLICY.fatal, "symbols", "shouting"),
    minor=(
        "repeated_lines",
        "odd_word_length",
        "mostly_digits",
        "bullet_list",
        "cut_off_lines",
    ),
    tolerated=1,
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """``doc_id``, every measurement and the ``failures`` bits of each row. Write it once and judge it often.

    A null or empty text measures 0 throughout and fails only ``too_short``. The work on a text of n words
    grows as n log n. Rows are measured one by one, whether or not their ids are null or repeated. Other
    columns are ignored, and an empty table gives an empty ledger.
    """
    # A generator's output cannot be inlined into later expressions, so each text is measured exactly once.
    measured = docs.select(
        "doc_id", inline(array(_compute_text_metrics(coalesce("text", lit("")))))
    )
    bits = " | ".join(
        f"if({condition}, {build_rule_mask([rule])}L, 0L)"
        for rule, condition in QUALITY_RULES.items()
    )
    return measured.withColumn("failures", expr(bits))


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to a ledger."""
    return ledger.withColumns(
        {"kept": policy.keeps(col("failures")), "policy_version": lit(policy.version)}
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """One row for each rule that some text fails.

    ``n_failed`` counts those texts and ``n_rescued`` the ones that ``policy`` would keep without this rule
    and rejects with it. ``always_with`` and ``ever_with`` have the bits of the other rules that all of them,
    and any of them, also fail.
    """
    patterns = ledger.groupBy("failures").agg(F.count("*").alias("n_docs"))
    rules = array(
        *(
            struct(lit(rule).alias("rule"), lit(build_rule_mask([rule])).alias("bit"))
            for rule in QUALITY_RULES
        )
    )
    failed = patterns.select("*", inline(rules)).filter("failures & bit != 0")
    others = expr("failures & ~bit")
    rescued = policy.keeps(others) & ~policy.keeps(col("failures"))
    return failed.groupBy("rule").agg(
        F.sum("n_docs").alias("n_failed"),
        F.sum(when(rescued, col("n_docs")).otherwise(0)).alias("n_rescued"),
        bit_and(others).alias("always_with"),
        bit_or(others).alias("ever_with"),
    )


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often a lambda inside ``body`` refers to it."""
    return transform(array(value), body)[0]


def _compute_text_metrics(text: Column) -> Column:
    def n_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": n_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_phrase_words(words),
            "n_upper": n_matches(r"\p{Lu}"),
            "n_digits": n_matches("[0-9]"),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(
                    lines, lambda line: ltrim(line).substr(1, 1).isin("-", "*", "•")
                )
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _bind_once(
        all_words,
        lambda words: _bind_once(worded_lines, lambda lines: measure(words, lines)),
    )


def _count_repeated_phrase_words(words: Column) -> Column:
    """The words inside a phrase that the text has twice or more.

    Each phrase is written with its place after it. Sorting brings equal phrases together.
    """

    def repeated_places(entries: Column) -> Column:
        def has_twin(phrases: Column) -> Column:
            return F.filter(
                entries,
                lambda _, at: phrases[at].isin(
                    get(phrases, at - 1), get(phrases, at + 1)
                ),
            )

        repeated = _bind_once(
            transform(
                entries, lambda entry: substring_index(entry, " ", _PHRASE_WORDS)
            ),
            has_twin,
        )
        return sort_array(
            transform(
                repeated, lambda entry: substring_index(entry, " ", -1).cast("int")
            )
        )

    def covered(places: Column) -> Column:
        new_words = transform(
            places,
            lambda place, at: least(place - get(places, at - 1), lit(_PHRASE_WORDS)),
        )
        return aggregate(new_words, lit(0), lambda total, n_new: total + n_new)

    phrases_with_places = transform(
        sequence(lit(0), size(words) - _PHRASE_WORDS),
        lambda place: concat_ws(
            " ",
            *(words[place + step] for step in range(_PHRASE_WORDS)),
            place.cast("string"),
        ),
    )
    n_covered = _bind_once(
        _bind_once(sort_array(phrases_with_places), repeated_places), covered
    )
    return when(size(words) > _PHRASE_WORDS, n_covered).otherwise(0)
