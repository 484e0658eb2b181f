"""Heuristic quality rules, compiled into one projection of built-in functions.

Each rule bounds one ratio of a text: word length, symbols, stop words or lines.
A text that breaks any rule is rejected.  Everything is computed row by row, so the
job neither shuffles nor runs Python, whatever the size of the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletalk.llm.common import WORD_SEPARATORS, let, words

SYMBOLS = "#*$%&|<>"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as was on be by this are from at or an not have "
    "der die und das ist von mit zu den auf für nicht sich ein eine dem des im auch "
    "le la les de et des est que un une dans pour qui sur pas au par du avec "
    "el los las y en se por con para no una su lo como más"
).split()


class Rule(NamedTuple):
    """A text passes if ``low <= measure <= high``; a missing bound is open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "mean_word_length", 1.5, 15.0),
    Rule("symbols", "symbols_per_word", None, 0.3),
    Rule("stop_words", "stop_word_share", 0.02, None),
    Rule("repeated_lines", "repeated_line_share", None, 0.5),
)


def repeated_window_words(tokens: Column) -> Column:
    """Words that lie in a five-word window found at least twice in the text.

    Windows are compared by 64-bit hash.  Only texts that repeat a window pay for
    sorting their windows, which takes n log n steps for n words.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)),
                           lambda i: F.xxhash64(F.slice(w, i, WINDOW)))

    def repeated_starts(placed: Column) -> Column:
        same = F.filter(placed, lambda x, i: (
            (F.get(placed, i - 1)["h"] == x["h"]) | (F.get(placed, i + 1)["h"] == x["h"])))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
            let(placed, lambda p: let(repeated_starts(p), covered)))

    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(let(hashes(tokens), count))


def measures(text: Column) -> Column:
    """A struct of the counts that the rules and reports need; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def counted(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WORD_SEPARATORS)) != "")
        return let(lines, lambda ls: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.translate(text, WORD_SEPARATORS, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(ls).cast("long").alias("n_lines"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            repeated_window_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        ))

    return let(words(text), counted)


def _ratios(m: Column) -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return m[part] / F.greatest(m[whole], F.lit(1))

    return {
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        # One word more, so that a short text is not judged by chance.
        "stop_word_share": (m["n_stop_words"] + 1) / F.greatest(m["n_words"], F.lit(1)),
        "repeated_line_share": share("n_dup_lines", "n_lines"),
    }


def broken_rules(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The names of the rules that a text with measures ``m`` breaks, in table order."""
    ratios = _ratios(m)
    checks = []
    for rule in rules:
        value = ratios[rule.measure]
        bad = F.lit(False)
        if rule.low is not None:
            bad = bad | (value < rule.low)
        if rule.high is not None:
            bad = bad | (value > rule.high)
        checks.append(F.when(bad, F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def fails_base(m: Column) -> Column:
    """True for a text under 10 words or with over a fifth of its words in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` as column ``doc``, with ``measures``, ``base_failed``, ``broken`` and ``kept``.

    Input columns stay inside ``doc``, so none can clash with the added ones.  Null and
    empty texts have no words and are rejected; repeated rows are judged alike; an empty
    table gives an empty result.
    """
    measured = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                           measures(docs[text]).alias("measures"))
    judged = measured.select("doc", "measures", fails_base(F.col("measures")).alias("base_failed"),
                             broken_rules(F.col("measures"), rules).alias("broken"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with unchanged columns."""
    # One expression: Spark would copy the measures into each comparison of a pushed-down filter.
    return docs.filter(let(measures(docs[text]), lambda m: ~fails_base(m) & (F.size(broken_rules(m, rules)) == 0)))
