"""Rule-based text quality: whole-text measures and a short-circuit cascade of rejection rules.

Everything here is a DataFrame expression. A word is a maximal run of
characters other than space and the ASCII control blanks (tab to carriage
return); a line ends at a line feed. Measures and rules are SQL expressions
over three columns: ``text`` (NULL read as empty), ``tokens`` (its words in order)
and ``words`` (a hash of each).
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \\t\\n\\u000b\\f\\r"
WINDOW = 8

WORDS = "transform(tokens, token -> xxhash64(token))"
N_WORDS = "CAST(size(words) AS LONG)"
WORD_CHARS = "CAST(length(array_join(tokens, '')) AS LONG)"
N_SYMBOLS = "CAST(length(text) - length(regexp_replace(text, '[#*$%&|<>]+', '')) AS LONG)"
N_DUP_LINES = f"""
transform(array(filter(split(text, '\\n'), line -> trim(BOTH '{BLANKS}' FROM line) <> '')),
          lines -> CAST(size(lines) - size(array_distinct(lines)) AS LONG))[0]"""
# The hashes of all windows are sorted with their positions, so that repeated
# windows are neighbours; the last step adds up the words that they cover. A
# one-element array binds a value that is used more than once.
N_REPEAT_WORDS = f"""
transform(
  array(CASE WHEN size(words) > {WINDOW}
        THEN transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW})))
        ELSE CAST(array() AS ARRAY<LONG>) END),
  windows -> CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE
    aggregate(
      transform(
        array(sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i)))),
        found -> sort_array(transform(
          filter(found, (w, j) -> w.h <=> get(found, j - 1).h OR w.h <=> get(found, j + 1).h), w -> w.i)))[0],
      named_struct('words', 0L, 'last', -{WINDOW}),
      (covered, i) -> named_struct('words', covered.words + least({WINDOW}, i - covered.last), 'last', i),
      covered -> covered.words) END)[0]"""


@dataclass(frozen=True)
class Rule:
    """A text is rejected where ``rejects`` (SQL over ``text``, ``tokens`` and ``words``) is true."""

    name: str
    rejects: str


BASE_RULES = (
    Rule("too_short", f"{N_WORDS} < 20"),
    Rule("repeated_passages", f"100 * {N_REPEAT_WORDS} > 30 * {N_WORDS}"),
)
STYLE_RULES = (
    Rule("symbols", f"10 * {N_SYMBOLS} > {N_WORDS}"),
    Rule("echoed_words", f"5 * size(filter(words, (w, i) -> w <=> get(words, i - 1))) > {N_WORDS}"),
    Rule("few_different_words", f"{N_WORDS} > 50 AND 10 * size(array_distinct(words)) < {N_WORDS}"),
    Rule("odd_word_length", f"{WORD_CHARS} NOT BETWEEN 2 * {N_WORDS} AND 20 * {N_WORDS}"),
)


def _prepared(texts: DataFrame, text: str) -> DataFrame:
    """The rows as one struct, so that no column name clashes, beside ``text`` and ``tokens``."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return texts.select(F.struct(*[F.col(f"`{c}`") for c in texts.columns]).alias("row"), whole.alias("text"),
                        F.filter(F.split(whole, "[ \\t-\\r]+"), lambda w: w != "").alias("tokens"))


def cascade(texts: DataFrame, rules: tuple[Rule, ...], text: str = "text", sample_rows: int = 300) -> list[Rule]:
    """``rules`` in the order that rejects most per second, measured on ``sample_rows`` rows.

    The order decides only how much work the cascade does: a text is kept when no
    rule rejects it, in any order.
    """
    sample = texts.select(F.col(f"`{text}`").alias("text")).limit(sample_rows).persist()
    rows = max(sample.count(), 1)
    worth = {}
    for rule in rules:
        test = _prepared(sample, "text").agg(F.count(rejected_by([rule])))
        seconds = []
        for _ in range(2):
            start = time.perf_counter()
            rejected = test.first()[0]
            seconds.append(time.perf_counter() - start)
        worth[rule] = (rejected + 0.5) / rows / min(seconds)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule])


def rejected_by(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects, or NULL; rules after it are not evaluated.

    The columns are bound to variables first. In a filter, Spark would otherwise
    put their expressions in place of every mention and split the text anew for
    each word.
    """
    cases = " ".join(f"WHEN {rule.rejects} THEN '{rule.name}'" for rule in rules)
    return F.expr(f"""transform(array(text), text -> transform(array(tokens), tokens ->
        transform(array({WORDS}), words -> CASE {cases} END)[0])[0])[0]""")


def keep_good(texts: DataFrame, text: str = "text") -> DataFrame:
    """The rows that no base or style rule rejects, with their columns unchanged.

    NULL and empty texts have no words and are rejected as too short; repeated
    rows are judged alike.
    """
    rules = cascade(texts, BASE_RULES + STYLE_RULES, text)
    return _prepared(texts, text).where(rejected_by(rules).isNull()).select("row.*")


def measure(texts: DataFrame, text: str = "text") -> DataFrame:
    """Every row as ``row``, its base measures, ``base_failed`` and ``kept``.

    All measures are whole-text counts (long); a NULL text measures like an empty
    one. ``kept`` is false where a base rule fails, else the cascade's verdict.
    """
    rules = cascade(texts, STYLE_RULES, text)
    measured = _prepared(texts, text).withColumn("words", F.expr(WORDS)).select(
        "row", "text", "tokens", F.expr(N_WORDS).alias("n_words"), F.expr(WORD_CHARS).alias("word_chars"),
        F.expr(N_SYMBOLS).alias("n_symbols"), F.expr(N_DUP_LINES).alias("n_dup_lines"),
        F.expr(N_REPEAT_WORDS).alias("n_repeat_words"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed)
    judged = judged.withColumn("rejected_by", F.when(F.col("base_failed"), "base").otherwise(rejected_by(rules)))
    return judged.withColumn("kept", F.col("rejected_by").isNull()).drop("text", "tokens")
