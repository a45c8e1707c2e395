"""Counts over the words and lines of a text, as Spark expressions.

A word is a maximal run of characters other than space and the controls 9 to 13.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLANKS = r"[\x20\x09-\x0D]+"
_NOT_BLANK = r"[^\x20\x09-\x0D]"
_SYMBOLS = r"[#*$%&|<>]"


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def text_statistics(text: str | Column) -> Column:
    """One struct of long counts for a text column; all are 0 for a null or wordless text.

    * ``n_words``: words
    * ``word_chars``: code points in words
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_lines``: lines with a word
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words in windows of three words that the text has twice or more
    """
    whole = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.filter(F.split(whole, _BLANKS), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(_NOT_BLANK))
    return let(words, lambda w: let(lines, lambda rows: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        (F.size(F.split(whole, _SYMBOLS)) - 1).cast("bigint").alias("n_symbols"),
        F.size(rows).cast("bigint").alias("n_lines"),
        (F.size(rows) - F.size(F.array_distinct(rows))).cast("bigint").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"))))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once.

    Most texts repeat no window, which the number of distinct hashes shows. In the others, windows are sorted by
    hash, so equal ones are neighbours. Each window marked as repeated then adds the words that no marked
    window before it holds: three, or the distance to the window before.
    """
    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                     1, F.greatest(F.size(words) - 2, F.lit(0)))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint"))
               .otherwise(_words_in_repeats(h)))


def _words_in_repeats(hashes: Column) -> Column:
    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    marked = let(F.sort_array(placed), lambda s: F.filter(
        s, lambda x, i: (x.hash == F.get(s, i + 1).hash) | (x.hash == F.get(s, i - 1).hash)))
    starts = F.sort_array(F.transform(F.coalesce(marked, F.array()), lambda x: x.at))
    first = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(starts, first, lambda sofar, at: F.struct(
        (sofar.n + F.least(F.lit(3), at - sofar.last)).alias("n"), at.alias("last")), lambda sofar: sofar.n)
