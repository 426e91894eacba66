"""Editions of one work in a book catalogue, found although titles are misspelt or years and publishers differ.

Two titles of an author match if all their words are equal but one, and that one
differs by a single typing error. Comparing titles word by word would take every
pair of books, so titles meet in two steps. First, by everything but one word:
for each word a title names its other words. Then, among those that agree there,
by the word without one of its letters, which two spellings one error apart
always share. A common word brings few spellings together in this way, however
many books there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.session import run_dir
from quarry.sources.files import write_table

_WORD = r"[\p{L}\p{M}\p{Nd}]+"
# Shorter words and numbers must be equal: "Part 1" is not "Part 2".
_SPELT = r"^[\p{L}\p{M}]{5,}$"


def _words(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), 0), F.lower)


def title_words(title: Column) -> Column:
    """The lower-case words of a title, without notes in brackets; ``&amp;`` is an ampersand."""
    return _words(F.regexp_replace(F.replace(title, F.lit("&amp;"), F.lit("&")), r"\([^)]*\)", " "))


def one_typing_error(a: Column, b: Column) -> Column:
    """Whether two words differ by one added, missing or replaced letter, or by two neighbours that changed places."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))) == b)
    return F.when(F.levenshtein(a, b) <= 1, True).when(F.length(a) == F.length(b), swapped).otherwise(False)


def _spellings(works: DataFrame) -> DataFrame:
    """``(work, rest, word)``: each word that may be misspelt, and a name of all that stands around it."""
    def named(seed: int) -> tuple[Column, Column]:
        each = F.transform("title", lambda w, i: F.xxhash64(F.lit(seed), i, w))
        return each, F.aggregate(each, F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h))

    (first, all_first), (second, all_second) = named(1), named(2)
    hashed = works.select("work", "author", "title", first.alias("first"), all_first.alias("all_first"),
                          second.alias("second"), all_second.alias("all_second"))
    each = hashed.select("work", "author", F.size("title").alias("n"), "all_first", "all_second",
                         F.posexplode(F.arrays_zip("title", "first", "second")).alias("place", "w"))
    # Taking a word's own hash out of the title's leaves the hash of the others.
    rest = F.struct("author", "n", "place", F.col("all_first").bitwiseXOR(F.col("w.first")).alias("a"),
                    F.col("all_second").bitwiseXOR(F.col("w.second")).alias("b"))
    return each.where(F.col("w.title").rlike(_SPELT)).select("work", rest.alias("rest"), F.col("w.title").alias("word"))


def misspelt_pairs(works: DataFrame) -> DataFrame:
    """``(a, b)``: works ``(work, author, title)`` of one author whose titles differ by one typing error in one word."""
    spellings = write_table(_spellings(works), run_dir(works.sparkSession, "title-spellings"))
    several = spellings.groupBy("rest").agg(F.min("word").alias("low"), F.max("word").alias("high")).where("low != high")
    left = spellings.join(several.select("rest"), "rest", "left_semi")
    shorter = F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.concat(
        F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word"))))
    near = left.select("*", F.explode(F.array_distinct(F.concat(F.array("word"), shorter))).alias("part"))
    near = write_table(near, run_dir(works.sparkSession, "near-spellings"))
    others = near.select("rest", "part", F.col("work").alias("other"), F.col("word").alias("other_word"))
    pairs = near.join(others, ["rest", "part"]).where("word < other_word").where(
        one_typing_error(F.col("word"), F.col("other_word")))
    return pairs.select(F.col("work").alias("a"), F.col("other").alias("b")).distinct()


def link_editions(books: DataFrame) -> DataFrame:
    """``(isbn, work_isbn, n_editions)`` for every book.

    ``work_isbn`` is the smallest isbn of all books that chains of matching
    titles join to it, itself included. Authors must have the same words in the
    same order. A book without words in its title or author stands alone.
    """
    worded = books.select("isbn", F.array_join(_words(F.col("book_author")), " ").alias("author"),
                          title_words(F.col("book_title")).alias("title"))
    worded = write_table(worded, run_dir(books.sparkSession, "book-words"))
    named = worded.where((F.col("author") != "") & (F.size("title") > 0))
    works = named.groupBy("author", "title").agg(F.min("isbn").alias("work"))
    works = write_table(works, run_dir(books.sparkSession, "works"))
    joined = connected_components(misspelt_pairs(works)).toDF("work", "work_isbn")
    works = works.join(joined, "work", "left").select("author", "title", F.coalesce("work_isbn", "work").alias("work_isbn"))
    placed = worded.join(works, ["author", "title"], "left").select(
        "isbn", F.coalesce("work_isbn", "isbn").alias("work_isbn"))
    placed = write_table(placed, run_dir(books.sparkSession, "placed-books"))
    return placed.join(placed.groupBy("work_isbn").agg(F.count(F.lit(1)).alias("n_editions")), "work_isbn").select(
        "isbn", "work_isbn", "n_editions")
