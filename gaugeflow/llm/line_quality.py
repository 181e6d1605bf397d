"""Quality rules that clean a text line by line before they judge the document.

Every line is checked for punctuation, symbols, navigation and boilerplate; failing
lines go, and a document that loses too much of its text is rejected. Counts of
the whole text (symbols, repeated lines, repeated passages) stand beside the
verdict. All of it is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.common import NOT_SPACES, SPACES, documents, let

LEAST_WORDS = 20
# Percent of words in repeated passages above which a document fails.
MOST_REPEATED = 30
PASSAGE_WORDS = 8
# Share of its words that a document may lose with its failing lines.
MOST_LOST = 0.5

# A line of prose ends a sentence, or is long enough to be one that was cut.
SENTENCE_END = r"[.!?…。！？:;][\"'”’»)\]]*\s*$"
LEAST_PROSE_WORDS = 8
# Separators of menus and breadcrumbs; a line is navigation if every third word or more is one.
MENU_SIGNS = r"(?<!\S)(\||>|»|›|·|•|/|::)(?!\S)"
# Signs that prose has few of; a line fails with more than one for every two words.
SYMBOLS = "[#*$%&|<>]"
BOILERPLATE = (
    r"(?i)(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|use cookies|"
    r"enable javascript|sign (in|up) (to|for)|subscribe to our|click here|lorem ipsum|^\s*(copyright|©|\(c\)))"
)


def words_of(text: Column) -> Column:
    """Array of the words of a text; empty for texts without one."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES + "+"))


def repeated_words(words: Column, width: int = PASSAGE_WORDS) -> Column:
    """Words within runs of ``width`` words that a text holds at least twice.

    Runs are compared by 64-bit hash. Only texts with equal runs are sorted.
    """

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))

        def repeats(ordered: Column) -> Column:
            def has_twin(x: Column, k: Column) -> Column:
                before = F.when(k > 0, F.get(ordered, k - 1)["run"])
                return before.eqNullSafe(x["run"]) | F.get(ordered, k + 1)["run"].eqNullSafe(x["run"])

            starts = F.sort_array(F.transform(F.filter(ordered, has_twin), lambda x: x["i"]))
            nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
            return F.aggregate(
                starts,
                nothing,
                lambda done, i: F.struct((i + width).alias("end"), (done["words"] + i + width - F.greatest(i, done["end"])).alias("words")),
                lambda done: done["words"],
            )

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(let(placed, repeats))

    def runs_of(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width))))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= width, F.lit(0)).otherwise(let(let(hashes, runs_of), covered))


def line_fails(line: Column) -> Column:
    """True for lines that are navigation, boilerplate, full of symbols, or short and without the end of a sentence."""
    size = F.regexp_count(line, F.lit(f"{NOT_SPACES}+"))
    menu = F.regexp_count(line, F.lit(MENU_SIGNS)) * 3 >= size
    stub = (size < LEAST_PROSE_WORDS) & ~line.rlike(SENTENCE_END)
    noise = F.regexp_count(line, F.lit(SYMBOLS)) * 2 > size
    return menu | noise | stub | line.rlike(BOILERPLATE)


def clean_lines(docs: DataFrame, most_lost: float = MOST_LOST) -> DataFrame:
    """Add the counts, ``cleaned_text``, ``base_failed`` and ``kept`` to every row.

    Lines without a word are left as they are. Null and empty texts have no
    words and fail. Columns of the input named like the added ones are replaced.
    """
    text = F.coalesce("text", F.lit(""))

    def line_counts(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    lines = F.split(text, "\n")
    passing = F.filter(lines, lambda line: (F.btrim(line, F.lit(" \t\x0b\x0c\r")) == "") | ~line_fails(line))
    counted = docs.withColumns(
        {
            "n_words": F.regexp_count(text, F.lit(f"(?<!{NOT_SPACES}){NOT_SPACES}")).cast("long"),
            "word_chars": (F.length(text) - F.regexp_count(text, F.lit(SPACES))).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": let(F.filter(lines, lambda line: line.rlike(NOT_SPACES)), line_counts).cast("long"),
            "n_repeat_words": let(words_of(F.col("text")), repeated_words).cast("long"),
            "cleaned_text": F.array_join(passing, "\n"),
        }
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.regexp_count("cleaned_text", F.lit(f"(?<!{NOT_SPACES}){NOT_SPACES}"))
    return counted.withColumns({"base_failed": failed, "kept": ~failed & (left >= (1 - most_lost) * F.col("n_words"))})


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return clean_lines(documents(spark, tables_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
