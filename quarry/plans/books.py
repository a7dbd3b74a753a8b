"""Text-corpus jobs over book lines: longest words and per-book line statistics.

A token is a maximal run of ASCII letters, digits and underscore, lower-cased
after splitting. The longest-word search keeps the best token of each line in
an array expression, then takes a global or per-book minimum of
``(-length, word)``; partial aggregation reduces every task to one candidate
before the shuffle, so no row per token is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sinks.files import write_text_lines
from quarry.session import fresh_path
from quarry.sources.tables import Tables

TOKEN = r"[A-Za-z0-9_]+"
BLANK = r"(?s)^\s*\z"


def tokens(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(TOKEN), 0)


def _best_of_line(line: Column) -> Column:
    """struct(neg_len, word) of the line's longest token (alphabetical on ties), or NULL."""
    cand = F.transform(tokens(line), lambda t: F.struct((-F.length(t)).alias("neg_len"),
                                                        F.lower(t).alias("word")))
    return F.array_min(cand)


def longest_word(book_lines: DataFrame) -> DataFrame:
    """One row (length, word); no rows when the corpus has no token."""
    best = book_lines.select(_best_of_line(F.col("line")).alias("b")).agg(F.min("b").alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        (-F.col("b.neg_len")).cast("int").alias("length"), F.col("b.word").alias("word"))


def longest_word_per_book(book_lines: DataFrame) -> DataFrame:
    best = (book_lines.select("book_id", _best_of_line(F.col("line")).alias("b"))
            .groupBy("book_id").agg(F.min("b").alias("b")))
    return best.where(F.col("b").isNotNull()).select(
        "book_id", (-F.col("b.neg_len")).cast("int").alias("length"), F.col("b.word").alias("word"))


def book_line_stats(book_lines: DataFrame) -> DataFrame:
    return book_lines.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").rlike(BLANK), F.lit(1))).alias("blank_lines"),
        F.sum(F.size(tokens(F.col("line")))).cast("bigint").alias("words"),
        F.max("line_no").alias("max_line_no"))


def word_counts(book_lines: DataFrame) -> DataFrame:
    """Occurrences of each word and the books that have it, most frequent first.

    Words are counted per book before the books are counted, so a word that is
    everywhere arrives as one row per task and book.
    """
    words = book_lines.select("book_id", F.explode(tokens(F.col("line"))).alias("token"))
    per_book = words.groupBy(F.lower("token").alias("word"), "book_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_book.groupBy("word").agg(F.sum("n").alias("occurrences"), F.count("book_id").alias("books"))
            .orderBy(F.desc("occurrences"), F.asc("word")))


def write_longest_word(result: DataFrame, path: str) -> None:
    """The result as one text line: length, a tab, the word."""
    write_text_lines(result.select(F.concat_ws("\t", F.col("length").cast("string"), "word").alias("v")),
                     "v", path)


# ---------------------------------------------------------------- folder jobs

def longest_word_job(spark: SparkSession, folder: str) -> DataFrame:
    """The longest word, also written as one text line under the shared folder."""
    result = longest_word(Tables(spark, folder).book_lines)
    write_longest_word(result, fresh_path(spark, "reports", "longest_word"))
    return result


def longest_word_per_book_job(spark: SparkSession, folder: str) -> DataFrame:
    return longest_word_per_book(Tables(spark, folder).book_lines)


def word_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_counts(Tables(spark, folder).book_lines)


def book_line_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return book_line_stats(Tables(spark, folder).book_lines)


# ------------------------------------------- reference SQL (DuckDB dialect)

LONGEST_WORD_SQL = f"""
SELECT length(w)::INT AS length, w AS word
FROM (SELECT lower(unnest(regexp_extract_all(line, '{TOKEN}'))) AS w FROM book_lines) t
ORDER BY length(w) DESC, w ASC LIMIT 1
"""

LONGEST_WORD_PER_BOOK_SQL = f"""
SELECT book_id, length(arg_min(w, (-length(w), w)))::INT AS length, arg_min(w, (-length(w), w)) AS word
FROM (SELECT book_id, lower(unnest(regexp_extract_all(line, '{TOKEN}'))) AS w FROM book_lines) t
GROUP BY book_id
"""

BOOK_LINE_STATS_SQL = f"""
SELECT book_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_matches(line, '{BLANK}'))::BIGINT AS blank_lines,
       sum(len(regexp_extract_all(line, '{TOKEN}')))::BIGINT AS words,
       max(line_no)::BIGINT AS max_line_no
FROM book_lines GROUP BY book_id
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS occurrences, count(DISTINCT book_id)::BIGINT AS books
FROM (SELECT book_id, lower(unnest(regexp_extract_all(line, '{TOKEN}'))) AS word FROM book_lines)
GROUP BY word ORDER BY occurrences DESC, word
"""
