"""Line-first quality rules: drop bad lines, then documents that lose too much.

Everything is a DataFrame expression over the document's own row: no shuffle, no
Python. Each line is judged by itself:

- symbols: more than one in ten of its characters is one of ``#*$%&|<>``;
- navigation: three or more separators (``|``, ``>``, ``»``, ``•``), at least one for every four words;
- shouting: five words or more, and more than half of its letters are capitals;
- repetition: ten words or more, fewer than three in ten of them different;
- punctuation: thirty words or more without any mark that ends a sentence or clause;
- boilerplate: a stock phrase of web pages or a copyright sign, in a line of at most thirty words;
- menu: one of three or more successive lines of at most four words that don't end like a sentence,
  whatever their language (the only rule that looks at a line's neighbours).

Lines that break a rule are removed. A document is rejected when it fails the
basic checks on its whole text (under ``MIN_WORDS`` words, or more than
``MAX_REPEAT_PERCENT`` percent of them inside repeated eight-word windows) or
when fewer than ``MIN_KEPT_PERCENT`` percent of its words are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import SPACES, SPACES_PATTERN, read_table, words_of

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_KEPT_PERCENT = 50
WINDOW = 8
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|>»•"

MENU_WORDS = 4

# Stock phrases of web pages in English, German, Spanish and French, in lower case.
BOILERPLATE = (
    "accept all cookies|all rights reserved|click here to|cookie policy|enable javascript|"
    "lorem ipsum|privacy policy|read more|share on facebook|sign up for our newsletter|"
    "skip to content|subscribe to our|terms of service|terms of use|"
    "alle cookies akzeptieren|alle rechte vorbehalten|auf facebook teilen|newsletter abonnieren|zum inhalt springen|"
    "aceptar todas las cookies|compartir en facebook|política de privacidad|saltar al contenido|todos los derechos reservados|"
    "accepter tous les cookies|aller au contenu|partager sur facebook|politique de confidentialité|tous droits réservés|"
    "©"
)


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _share_of_capitals_above_half(line: Column) -> Column:
    # Letters that change under lower() are capitals, those that change under upper() are small.
    capitals = F.length(F.regexp_replace(line, r"[^\p{Lu}]+", ""))
    small = F.length(F.regexp_replace(line, r"[^\p{Ll}]+", ""))
    return capitals > small


def line_fails(line: Column, words: Column) -> Column:
    """Whether a line with these words breaks one of the line rules."""
    n = F.size(words)
    separators = _count(line, SEPARATORS)
    return (
        (_count(line, SYMBOLS) * 10 > F.length(line))
        | ((separators >= 3) & (separators * 4 >= n))
        | ((n >= 10) & (F.size(F.array_distinct(words)) * 10 < n * 3))
        | ((n >= 5) & _share_of_capitals_above_half(line))
        | ((n >= 30) & ~line.rlike(r"[.!?,;:…。！？،؛।]"))
        | ((n <= 30) & F.lower(line).rlike(BOILERPLATE))
    )


def could_be_menu_entry(line: Column, words: Column) -> Column:
    """Whether a line is short and doesn't end like a sentence or part of one."""
    return (F.size(words) <= MENU_WORDS) & ~line.rlike(r"[.!?,;:…。！？،؛।]\W*$")


def in_menu(entries: str, at: Column) -> Column:
    """Whether the line at this place belongs to three successive ones that could be menu entries."""
    is_entry = lambda i: F.coalesce(F.get(entries, i), F.lit(False))
    before, after = is_entry(at - 1), is_entry(at + 1)
    return is_entry(at) & ((before & after) | (before & is_entry(at - 2)) | (after & is_entry(at + 2)))


def judged(docs: DataFrame) -> DataFrame:
    """Judge every document; one row each with the columns below.

    ``doc`` (all input columns as a struct, so no name can clash), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (longs),
    ``base_failed``, ``kept`` and ``kept_text`` (the lines that passed, joined
    by line feeds). A null or empty text has no words and fails.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    split = docs.select(F.struct("*").alias("doc")).select(
        "doc", text.alias("whole"), words_of(F.col("doc.text")).alias("words"), F.split(text, "\n").alias("lines")
    )
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)),
                    lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
    )
    lines = F.transform("lines", lambda line: F.struct(line.alias("line"), words_of(line).alias("words")))
    hashed = split.select(
        "doc", "whole", F.size("words").cast("long").alias("n_words"), windows.alias("windows"),
        F.filter(lines, lambda x: F.size(x.words) > 0).alias("lines"),
    )
    # Only texts that repeat a window pay for sorting their windows.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ranked = hashed.withColumn(
        "ranked",
        F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))),
    ).withColumn("entries", F.transform("lines", lambda x: could_be_menu_entry(x.line, x.words)))
    same = lambda x, other: F.coalesce(F.get("ranked", other).h == x.h, F.lit(False))
    starts = F.filter(
        F.transform("ranked", lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["at"])), lambda at: at.isNotNull()
    )
    passed = F.filter("lines", lambda x, i: ~in_menu("entries", i) & ~line_fails(x.line, x.words))
    found = ranked.select(
        "doc", "whole", "n_words", "lines", F.sort_array(starts).alias("starts"), passed.alias("passed"),
    )
    # Each repeated window covers its words up to the start of the next one.
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    kept_words = F.aggregate("passed", F.lit(0).cast("long"), lambda total, x: total + F.size(x.words))
    measured = found.select(
        "doc", "n_words",
        F.length(F.translate("whole", SPACES, "")).cast("long").alias("word_chars"),
        _count(F.col("whole"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct(F.transform("lines", lambda x: x.line)))).cast("long")
        .alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        kept_words.alias("kept_words"),
        F.array_join(F.transform("passed", lambda x: x.line), "\n").alias("kept_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("kept_words") * 100 >= F.col("n_words") * MIN_KEPT_PERCENT)
    )


def clean(docs: DataFrame) -> DataFrame:
    """Keep the documents that pass, each reduced to its good lines; same columns as ``docs``."""
    # The row number keeps the filter above the verdict's projection. Pushed below, it would compute the nested
    # array functions again for every element.
    once = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    kept = judged(docs).withColumn("kept", once).filter("kept")
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return judged(docs).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
