"""Quality rules: a table of thresholds compiled into one Spark projection.

Every measure is a built-in column expression over the whole text, so the
filter runs inside the JVM in the pass that reads the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvpflow.llm.common import scratch_name, words

#: Very frequent words of English, French, German and Spanish prose.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was were with "
    "au aux ce dans de des du elle en est et il la le les par pas pour qui que sur un une "
    "als auf das dem den der die ein eine ist im mit nicht sich sie und von zu "
    "al como con del el es las los no por se su una y"
).split()

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

#: Words in a window that is looked up for repetition.
WINDOW = 8


class Rule(NamedTuple):
    """``measure`` of a document must lie between ``least`` and ``most`` (None: no bound)."""

    name: str
    measure: str
    least: float | None
    most: float | None


#: The default thresholds.  Ratios are per word, or per line with a word.
RULES = (
    Rule("words_too_long_or_short", "mean_word_chars", 2.0, 15.0),
    Rule("symbols", "symbol_ratio", None, 0.1),
    Rule("exclamations", "exclamation_ratio", None, 0.2),
    Rule("no_prose", "stop_word_ratio", 0.02, None),
    Rule("repeated_lines", "duplicate_line_ratio", None, 0.5),
)


def _count(text: Column, chars: str) -> Column:
    """How many of the ASCII characters ``chars`` are in ``text``."""
    rest = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), chars, text)
    return (F.octet_length(text) - F.octet_length(rest)).cast("long")


def _at(array: Column, i: Column) -> Column:
    return F.get(array, i)


def with_measures(df: DataFrame, text: str, out: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add column ``out``: a struct of the text's measures, the base rule's and the table's verdicts.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (words in eight-word windows that occur twice or more
    in the text), ``base_failed`` (fewer than 20 words, or over 30% of them
    repeated), ``failed_rules`` (names from ``rules``) and ``kept``.  A null
    text counts as empty and fails the base rule.  All other columns stay.
    """
    p = scratch_name(df, out)
    t, w, lines, marks, wins, runs = (f"{p}_{x}" for x in ("text", "words", "lines", "hashes", "windows", "sorted"))
    c = F.col
    df = df.withColumn(t, F.coalesce(c(text), F.lit(""))).withColumns(
        {
            w: words(c(t)),
            lines: F.filter(F.split(c(t), "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")),
        }
    )
    # One hash for each word, then one for each window of eight words.
    df = df.withColumn(marks, F.transform(w, lambda x: F.xxhash64(x)))
    starts = F.when(F.size(w) >= WINDOW, F.sequence(F.lit(0), F.size(w) - WINDOW)).otherwise(
        F.array().cast("array<int>")
    )
    df = df.withColumn(
        wins, F.transform(starts, lambda i: F.xxhash64(*(_at(c(marks), i + k) for k in range(WINDOW))))
    )
    # Only texts that repeat a window sort theirs; equal windows then stand side by side.
    repeats = F.size(F.array_distinct(wins)) < F.size(wins)
    df = df.withColumn(
        runs,
        F.when(repeats, F.sort_array(F.transform(wins, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))),
    )
    twice = F.filter(
        runs, lambda x, i: (x["h"] == _at(c(runs), i - 1)["h"]) | (x["h"] == _at(c(runs), i + 1)["h"])
    )
    places = F.sort_array(F.transform(twice, lambda x: x["at"]))
    # Words covered by the repeated windows, each counted once.
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, at: F.struct(
            (a["n"] + at + WINDOW - F.greatest(at, a["end"])).alias("n"), (at + WINDOW).alias("end")
        ),
        lambda a: a["n"].cast("long"),
    )
    n = F.size(w).cast("long")
    spaces = _count(c(t), " \t\n\x0b\x0c\r")
    spellings = sorted({f(x) for x in STOP_WORDS for f in (str, str.capitalize, str.upper)})
    base = f"{p}_base"
    df = df.withColumn(
        base,
        F.struct(
            n.alias("n_words"),
            (F.length(t) - spaces).cast("long").alias("word_chars"),
            _count(c(t), SYMBOLS).alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"),
            _count(c(t), "!").alias("n_exclamations"),
            F.size(F.filter(w, lambda x: x.isin(spellings))).cast("long").alias("n_stop_words"),
            F.size(lines).cast("long").alias("n_lines"),
        ),
    )
    m = {f: c(base)[f] for f in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}

    def ratio(a: str, b: str) -> Column:
        return F.coalesce(F.try_divide(c(base)[a], c(base)[b]), F.lit(0.0))

    measures = {
        "n_words": m["n_words"],
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "exclamation_ratio": ratio("n_exclamations", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeated_word_ratio": ratio("n_repeat_words", "n_words"),
    }
    broken = []
    for r in rules:
        x = measures[r.measure]
        bad = [*([x < r.least] if r.least is not None else []), *([x > r.most] if r.most is not None else [])]
        broken.append(F.when(reduce(lambda a, b: a | b, bad, F.lit(False)), F.lit(r.name)))
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    base_failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
    df = df.withColumn(f"{p}_failed", failed)
    return df.withColumn(
        out,
        F.struct(
            *(x.alias(k) for k, x in m.items()),
            base_failed.alias("base_failed"),
            (~base_failed & (F.size(f"{p}_failed") == 0)).alias("kept"),
            c(f"{p}_failed").alias("failed_rules"),
        ),
    ).drop(t, w, lines, marks, wins, runs, base, f"{p}_failed")


def measure(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, measures and verdicts."""
    d = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text"))
    return with_measures(d, "text", "m", rules).select("doc_id", "m.*")


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The documents that pass the base rule and every rule of the table, with their columns as they were."""
    out = scratch_name(docs)
    kept = f"{out}_kept"
    # Spark would move a plain filter below the measures and then compute them anew for every word.
    # It doesn't move one past a column that depends on the row's number.
    verdict = F.when(F.monotonically_increasing_id() >= 0, F.col(out)["kept"])
    return with_measures(docs, text, out, rules).withColumn(kept, verdict).where(kept).drop(out, kept)
