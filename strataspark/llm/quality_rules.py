"""Heuristic quality rules for web text, compiled from a table into one projection.

All measures and verdicts are Spark SQL expressions over the text of a row, so rules need no
shuffle and no Python on the executors.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strataspark.functions.projection import fence


class Rule(NamedTuple):
    """A document passes if ``measure`` lies from ``least`` to ``most``; None is no limit."""

    name: str
    measure: str
    least: float | None
    most: float | None


#: Words found in nearly any text of some length: English, German, French, Spanish.
STOP_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "with", "on", "as", "are", "this", "be", "at", "have"],
    "de": ["der", "die", "das", "und", "in", "zu", "den", "ist", "nicht", "von", "mit", "sich", "des", "auf", "für", "als", "dem", "ein", "eine"],
    "fr": ["le", "la", "les", "de", "des", "et", "un", "une", "en", "du", "que", "qui", "dans", "est", "pour", "par", "sur", "au", "plus"],
    "es": ["el", "la", "los", "las", "de", "que", "y", "en", "un", "una", "del", "por", "con", "para", "se", "no", "es", "su", "al"],
}

#: Hard limits: too short to judge, or mostly repeats of its own passages.
BASE_RULES = [
    Rule("length", "n_words", 20, None),
    Rule("repeated_words", "100 * n_repeat_words / n_words", None, 30),
]

RULES = [
    Rule("word_length", "word_chars / n_words", 2, 15),
    Rule("symbols", "n_symbols / n_words", None, 0.5),
    Rule("stop_words", "n_stop_words / n_words", 0.01, None),
    Rule("repeated_lines", "n_dup_lines / n_lines", None, 0.5),
]

_SPACE = r"[\\x20\\x09-\\x0D]+"
_WINDOW = 8


def _measures(docs: DataFrame, text: Column) -> tuple[DataFrame, list[str]]:
    """``docs`` with the measures as columns of one struct, added in steps so that each array
    is worked out once; the names of all added columns."""
    names = [f"_{n}_of_text" for n in ("body", "words", "windows", "repeats", "measures")]
    while {n.lower() for n in docs.columns} & set(names):
        names = ["_" + n for n in names]
    body, words, windows, repeats, measures = names
    stop = ", ".join(f"'{w}'" for w in sorted({w for some in STOP_WORDS.values() for w in some}))
    docs = docs.withColumn(body, F.coalesce(text.cast("string"), F.lit("")))
    docs = docs.withColumn(words, F.expr(f"filter(split({body}, '{_SPACE}'), w -> w <> '')"))
    docs = docs.withColumn(windows, F.expr(f"""if(size({words}) <= {_WINDOW}, array(), transform(
        array(transform({words}, w -> xxhash64(w))), h -> transform(sequence(1, size(h) - {_WINDOW - 1}), i -> xxhash64(slice(h, i, {_WINDOW}))))[0])"""))
    # Places of windows found more than once: neighbours after sorting by hash. Most texts have none.
    docs = docs.withColumn(repeats, F.expr(f"""if(size(array_distinct({windows})) = size({windows}), array(), transform(
        array(sort_array(transform({windows}, (h, i) -> struct(h, i)))), s -> sort_array(transform(
            filter(s, (x, i) -> x.h = get(s, i - 1).h or x.h = get(s, i + 1).h), x -> x.i)))[0])"""))
    docs = docs.withColumn(measures, F.expr(f"""transform(array(filter(split({body}, '\\n'), l -> l rlike '[^\\\\x20\\\\x09-\\\\x0D]')), lines -> struct(
        cast(size({words}) as bigint) as n_words,
        cast(length(array_join({words}, '')) as bigint) as word_chars,
        cast(regexp_count({body}, '[#*$%&|<>]') as bigint) as n_symbols,
        cast(size(lines) as bigint) as n_lines,
        cast(size(lines) - size(array_distinct(lines)) as bigint) as n_dup_lines,
        aggregate(transform({repeats}, (p, i) -> least({_WINDOW}, coalesce(get({repeats}, i + 1) - p, {_WINDOW}))), 0L, (n, k) -> n + k) as n_repeat_words,
        cast(size(filter({words}, w -> lower(w) in ({stop}))) as bigint) as n_stop_words))[0]"""))
    return docs, names


def _passes(rules: list[Rule], measures: str) -> Column:
    """One condition for a table of rules. A ratio of an empty text is null and passes."""
    checks = []
    for rule in rules:
        value = re.sub(r"\b(n_\w+|word_chars)\b", rf"{measures}.\1", rule.measure)
        if "/" in value:
            top, bottom = value.split("/")
            value = f"{top}/ nullif({bottom.strip()}, 0)"
        checks += [f"coalesce({value} >= {rule.least}, true)"] * (rule.least is not None) + [f"coalesce({value} <= {rule.most}, true)"] * (rule.most is not None)
    return F.expr(" and ".join(checks) or "true")


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words within runs of
    eight that the text has twice or more), ``n_lines``, ``n_stop_words``, ``base_failed`` and
    ``kept``. A null text has no words, like an empty one, and fails. Rows are judged alone, so
    null or repeated ids do no harm. Other columns are ignored.
    """
    rows, names = _measures(docs.select("doc_id", "text"), F.col("text"))
    failed = ~_passes(BASE_RULES, names[-1])
    kept = ~failed & _passes(RULES if rules is None else rules, names[-1])
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select("doc_id", *[F.col(f"{names[-1]}.{n}") for n in shown], failed.alias("base_failed"), kept.alias("kept"), *[F.col(f"{names[-1]}.{n}") for n in ("n_lines", "n_stop_words")])


def passing(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns.

    The measures are fenced off, or the filter would work each of them out again.
    """
    rows, names = _measures(docs, docs["text"])
    return fence(rows, names[-1:]).where(_passes(BASE_RULES, names[-1]) & _passes(RULES if rules is None else rules, names[-1])).drop(*names)
