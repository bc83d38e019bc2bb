"""Rules on the quality of a text, as one projection of built-in expressions.

``measures`` lists what is counted in a text, ``RULES`` which values a text may
have.  Both become plain Spark expressions: no user function runs, and the
table is read once, with nothing shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A text passes if ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


#: A text is too short or repeats itself; no other measure can make up for it.
BASE_RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_share", None, 0.5),
)
RULES = (
    Rule("word_length", 2, 12),
    Rule("symbol_share", None, 0.3),
    Rule("dup_line_share", None, 0.5),
    Rule("n_stop_words", 2, None),
)
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is",
    "der", "die", "das", "und", "ist", "nicht", "von", "zu", "mit", "den",
    "le", "la", "les", "de", "et", "est", "que", "un", "une", "pour",
    "el", "los", "las", "del", "y", "en", "por", "con", "no", "se",
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it's used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words_in_repeats(words: Column, width: int = 3) -> Column:
    """Words that lie in a run of ``width`` words found at least twice."""
    runs = F.when(F.size(words) >= width, F.transform(
        F.sequence(F.lit(0), F.size(words) - width),
        lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(width)]).alias("run"),
                           i.alias("at"))))

    def repeated(runs: Column) -> Column:
        return F.transform(
            F.filter(runs, lambda x, i: F.coalesce(F.get(runs, i - 1)["run"] == x["run"], F.lit(False))
                     | F.coalesce(F.get(runs, i + 1)["run"] == x["run"], F.lit(False))),
            lambda x: x["at"])

    # Runs overlap: each adds the words that the one before it doesn't cover.
    covered = F.aggregate(
        F.sort_array(_let(F.sort_array(runs), repeated)),
        F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
        lambda sum_, at: F.struct((sum_["n"] + F.least(F.lit(width), at - sum_["last"])).alias("n"),
                                  at.alias("last")),
        lambda sum_: sum_["n"])
    return F.coalesce(covered, F.lit(0))


def measures(text: Column) -> dict[str, Column]:
    """What is counted in a text; a null text counts as empty.

    Words are runs of characters other than the space and U+0009 to U+000D.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _words_in_repeats(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long").alias("n_stop_words")))
    return {
        "of_words": of_words,
        "word_chars": F.length(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "of_lines": _let(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))),
    }


#: Ratios of the counts; a text without words or lines has ratios of 0.
_RATIOS = {
    "repeat_share": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_stop_words",
          "n_lines")


def passes(rules: Sequence[Rule], counts: Callable[[str], Column]) -> Column:
    """The rules as one condition on the columns that ``counts`` gives by name."""
    condition = F.lit(True)
    for rule in rules:
        if rule.measure in _RATIOS:
            part, whole = map(counts, _RATIOS[rule.measure])
            # Compared as products, so that a value at the limit is exact.
            value, unit = part, F.greatest(whole, F.lit(1))
        else:
            value, unit = counts(rule.measure), F.lit(1)
        if rule.low is not None:
            condition &= value >= unit * rule.low
        if rule.high is not None:
            condition &= value <= unit * rule.high
    return condition


def judge_quality(docs: DataFrame, base_rules: Sequence[Rule] = BASE_RULES,
                  rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """Add the counts of each text, ``base_failed`` and ``kept`` to ``docs``.

    ``base_failed`` tells that a text breaks one of ``base_rules``, ``kept``
    that it breaks no rule at all.  Columns of ``docs`` with the names of added
    ones are replaced.  A null or empty text has counts of 0 and fails.
    """
    added = (*COUNTS, "base_failed", "kept")
    given = [c for c in docs.columns if c not in added]
    counted = docs.select(*[F.col(f"`{c}`") for c in given],
                          F.struct(*[v.alias(k) for k, v in measures(F.col(f"`{text_col}`")).items()])
                          .alias("_measures"))
    inner = {"n_words": "of_words.", "n_repeat_words": "of_words.", "n_stop_words": "of_words.",
             "n_dup_lines": "of_lines.", "n_lines": "of_lines."}
    counts = counted.select(*[F.col(f"`{c}`") for c in given],
                            *[F.col(f"_measures.{inner.get(c, '')}{c}").alias(c) for c in COUNTS])
    failed = ~passes(base_rules, F.col)
    return counts.select("*", failed.alias("base_failed"),
                         (~failed & passes(rules, F.col)).alias("kept"))
