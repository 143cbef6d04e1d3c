"""Quality rules: a table of thresholds compiled into one Spark projection.

Every text gets its counts (words, characters in words, symbols, stop words, lines that
repeat, words in repeated passages), and each rule bounds one ratio of them.  All of it is
built from Spark's own functions, row by row, so a corpus of any size needs no shuffle.

Words are runs of characters other than a space, tab, line feed, vertical tab, form feed
and carriage return.  Defined results: null counts as empty; a ratio of nothing is 0; a
text that fails ``too_short`` or ``repeats_itself`` is judged by that alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"

#: Common function words of English, German, French and Spanish; they count capitalized, too.
STOP_WORDS = (
    "the of and to a in is that it for was on with be as by this are at from "
    "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als "
    "de la le et les des en un du une que est pour qui dans sur au par pas avec "
    "el y los se del las por con no una para su es al lo como más").split()


class Rule(NamedTuple):
    """``ratio`` must lie within [low, high]; None leaves a side open."""

    name: str
    ratio: str
    low: float | None
    high: float | None


#: A text that fails one of these is not worth judging further.
BASE_RULES = (
    Rule("too_short", "n_words", 50, None),
    Rule("repeats_itself", "repeated_share", None, 0.5),
)
RULES = (
    Rule("word_length", "mean_word_chars", 3, 10),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("stop_words", "stop_word_share", 0.03, None),
    Rule("repeated_lines", "repeated_line_share", None, 0.4),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that the text holds more than once.

    Windows are compared by 64-bit hash.  Only texts in which one repeats sort them; equal
    ones then stand together, and their places, in text order, tell what they cover."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(places: Column) -> Column:
        return F.aggregate(F.transform(places, lambda x, i: F.least(F.coalesce(F.get(places, i + 1) - x, F.lit(3)), F.lit(3))),
                           F.lit(0), lambda total, x: total + x)

    def repeats(ordered: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(ordered, i)["window"] == x["window"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["place"]))

    def ordered(found: Column) -> Column:
        return F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("window"), i.alias("place"))))

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            _let(_let(ordered(found), repeats), covered))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(windows, count))


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


#: What ``text_counts`` adds.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts of each ``text``, all long.

    They are one expression that splits the text once, so filters on them, which Spark
    moves below the projection, do not split it again for every word."""
    text = F.coalesce("text", F.lit(""))
    stop_words = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})

    def counts(words: Column, lines: Column) -> Column:
        values = (F.size(words), F.length(F.array_join(words, "")), F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
                  F.size(F.filter(words, lambda w: w.isin(*stop_words))),
                  F.size(lines), F.size(lines) - F.size(F.array_distinct(lines)), _repeated_words(words))
        return F.struct(*[value.cast("long").alias(name) for name, value in zip(COUNTS, values)])

    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = docs.withColumn("_counts", _let(words, lambda w: _let(lines, lambda l: counts(w, l))))
    return counted.withColumns({name: F.col(f"_counts.{name}") for name in COUNTS}).drop("_counts")


#: The ratios that rules may bound, by the counts they are made of.
RATIOS = {
    "n_words": lambda: F.col("n_words"),
    "mean_word_chars": lambda: _share(F.col("word_chars"), F.col("n_words")),
    "symbols_per_word": lambda: _share(F.col("n_symbols"), F.col("n_words")),
    "stop_word_share": lambda: _share(F.col("n_stop_words"), F.col("n_words")),
    "repeated_share": lambda: _share(F.col("n_repeat_words"), F.col("n_words")),
    "repeated_line_share": lambda: _share(F.col("n_dup_lines"), F.col("n_lines")),
}


def failures(rules: Sequence[Rule]) -> Column:
    """The names of the rules that a row of counts fails, in the rules' order."""
    def fails(rule: Rule) -> Column:
        ratio = RATIOS[rule.ratio]()
        bounds = [ratio < rule.low] if rule.low is not None else []
        bounds += [ratio > rule.high] if rule.high is not None else []
        return F.when(bounds[0] if len(bounds) == 1 else bounds[0] | bounds[1], F.lit(rule.name))

    return F.array_compact(F.array(*[fails(rule) for rule in rules]))


def apply_quality_rules(docs: DataFrame, base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with its counts, ``failed`` (names of the rules broken), ``base_failed``
    and ``kept``.  Columns of ``docs`` that have one of these names are replaced."""
    judged = text_counts(docs).withColumn("failed", failures(base)).withColumn("base_failed", F.size("failed") > 0)
    judged = judged.withColumn("failed", F.when(F.col("base_failed"), F.col("failed")).otherwise(failures(rules)))
    return judged.withColumn("kept", F.size("failed") == 0)
