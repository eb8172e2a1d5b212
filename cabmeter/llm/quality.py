"""Quality rules for documents, as one table of thresholds.

Each rule names a count, what it is taken per, and the percentages between
which it must lie.  ``judged`` compiles the table into a single projection
of Spark functions, so rules can be changed or added as data.

Counts of a text (words are runs without ASCII white space):

* ``n_words``, ``word_chars``: words, and characters in them
* ``n_symbols``: characters of ``#*$%&|<>``
* ``n_stop_words``: words that are in the list of frequent words, as written
* ``n_lines``, ``n_dup_lines``: lines with a word, and those equal to an earlier one
* ``n_repeat_words``: words inside 5-word windows that the text has twice or more
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPEAT_WINDOW = 5
_BLANK = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

# Frequent words of English, German, French and Spanish; pass others for other languages.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this", "to", "was", "with",
    "auf", "das", "den", "der", "des", "die", "ein", "eine", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "que", "qui", "un", "une",
    "con", "del", "el", "las", "los", "no", "por", "se", "su", "y",
)


class Rule(NamedTuple):
    """``count`` must be from ``least`` to ``most`` percent of ``per``; texts with fewer than ``from_words`` words are not judged by it."""

    name: str
    count: str
    per: str
    least: int | None = None
    most: int | None = None
    from_words: int = 0


# Texts that fail one of these are unusable whatever the other rules say.
BASE_RULES = (
    Rule("few words", "n_words", "one", least=1000),
    Rule("repeated words", "n_repeat_words", "n_words", most=20),
)
RULES = (
    Rule("short words", "word_chars", "n_words", least=200),
    Rule("long words", "word_chars", "n_words", most=2000),
    Rule("symbols", "n_symbols", "n_words", most=20),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=40),
    Rule("few stop words", "n_stop_words", "n_words", least=4, from_words=50),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column, window: int) -> Column:
    """How many words lie in windows that occur twice or more."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - window + 1, F.lit(0)))
    hashes = F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(words, i + k) for k in range(1, window)]))

    def covered(hashes: Column) -> Column:
        def twice(sorted_: Column) -> Column:
            equal = lambda x, i: F.get(sorted_, i)["hash"].eqNullSafe(x["hash"])
            return F.filter(sorted_, lambda x, i: equal(x, i + 1) | ((i > 0) & equal(x, F.greatest(i - 1, F.lit(0)))))

        places = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.aggregate(
            F.sort_array(F.transform(_with(places, twice), lambda x: x["at"])), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, at: F.struct((s["n"] + at + window - F.greatest(s["end"], at)).alias("n"), (at + window).alias("end")), lambda s: s["n"],
        )

    return _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def measured(docs: DataFrame, text: str = "text", stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """The given columns in a struct ``row``, so names cannot clash, beside the counts of each text; a null text has none."""
    body = F.coalesce(docs[text].cast("string"), F.lit(""))
    split = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), body.alias("body"),
        F.array_remove(F.split(body, _BLANK), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    counts = {
        "one": F.lit(1),
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.char_length("body") - F.char_length(F.translate("body", _SYMBOLS, "")),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(*stop_words))),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words"), REPEAT_WINDOW),
    }
    return split.select("row", *[count.cast("long").alias(name) for name, count in counts.items()])


def _failed(rules: Sequence[Rule]) -> Column:
    """The names of the rules that a row of counts breaks."""
    broken = []
    for rule in rules:
        share, whole = 100 * F.col(rule.count), F.col(rule.per)
        outside = [share < rule.least * whole] if rule.least is not None else []
        outside += [share > rule.most * whole] if rule.most is not None else []
        for test in outside:
            broken.append(F.when((F.col("n_words") >= rule.from_words) & test, F.lit(rule.name)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def judged(
    docs: DataFrame, text: str = "text", base: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """``measured`` with ``base_failed`` (a rule of ``base`` is broken), ``failed`` (names of all broken rules) and ``kept`` (none is).

    Null and empty texts have no words and fail the base rules.  Rows are
    judged one by one: repeated rows get the same verdict.
    """
    counts = measured(docs, text, stop_words)
    return counts.withColumns({"base_failed": F.size(_failed(base)) > 0, "failed": _failed([*base, *rules])}).withColumn("kept", F.size("failed") == 0).drop("one")
