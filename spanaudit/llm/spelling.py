"""Rare spellings grouped with the common word that they differ from by one letter.

Each word is cut into two halves. One inserted, deleted or replaced letter
leaves a half as it is, moved by at most one place. So the longer of two such
words contributes its two halves and the other one the stretches that lie
where such a half can. Words meet where both agree, and only those pairs are
compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanaudit.llm.storage import store

#: Letters of a word: ASCII and the accented letters of Latin-1.
LETTERS = "([A-Za-zÀ-ÿ]+)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """word and n (occurrences in all texts) of words with enough letters and occurrences.

    Only A-Z are lower-cased. Null and empty texts have no words.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(1))).alias("word"))
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _stretch(word: Column, start: Column, size: Column) -> Column:
    return F.substring(word, start + 1, size)


def _letters(word: Column) -> Column:
    """A bit for each letter (modulo 64) that tells whether the word has an odd number of it; one edit changes two at most."""
    return F.aggregate(F.split(word, ""), F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64)))


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs (a, b) of words that differ by one inserted, deleted or replaced letter, with their counts n_a and n_b; each pair once.

    a is the longer word, or the smaller one of equally long ones.
    """
    word, size = F.col("word"), F.length("word")

    def half(length: Column) -> Column:
        return F.floor(length / 2).cast("int")

    def key(side: int, length: Column, text: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), length.alias("length"), text.alias("text"))

    # Of a word with `length` letters: its halves.
    halves = F.array(key(0, size, _stretch(word, F.lit(0), half(size))), key(1, size, _stretch(word, half(size), size)))
    # Where the halves of a word as long, or longer by one letter, lie if this word differs by one letter from it.
    longer = size + 1
    grams = F.array(
        key(0, size, _stretch(word, F.lit(0), half(size))),
        key(1, size, _stretch(word, half(size), size)),
        key(0, longer, _stretch(word, F.lit(0), half(longer))),
        key(1, longer, _stretch(word, half(longer) - 1, size)),
    )
    a = counts.select(F.col("word").alias("a"), F.col("n").alias("n_a"), _letters(word).alias("letters_a"), F.explode(halves).alias("key")).select("a", "n_a", "letters_a", "key.*")
    b = counts.select(F.col("word").alias("b"), F.col("n").alias("n_b"), _letters(word).alias("letters_b"), F.explode(grams).alias("key")).select("b", "n_b", "letters_b", "key.*")
    alike = F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 2
    # A pair that agrees in both places is taken at the first.
    first_agrees = F.substring("a", F.lit(1), half(F.length("a"))) == F.substring("b", F.lit(1), half(F.length("a")))
    once = (F.col("side") == 0) | ~first_agrees
    ordered = (F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))
    return a.join(b, ["side", "length", "text"]).where(alike & once & ordered & (F.levenshtein("a", "b", 1) == 1)).select("a", "b", "n_a", "n_b")


def variant_forms(docs: DataFrame, min_letters: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """The usual spelling of every word of docs: word, form, root, n, n_near, form_n.

    form is the most frequent word one letter away (the smallest of equally
    frequent ones), if it is at least `times` as frequent as the word; else
    null. root is where following forms ends, the word itself without a form.
    n and form_n count occurrences, n_near the words one letter away. Null and
    empty texts hold no words; a repeated row counts again. Columns other than
    text are ignored.
    """
    counts = store(word_counts(docs, min_letters, min_count), "word-counts")
    pairs = near_words(counts)
    sides = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))).alias("p")).select("p.*")
    best = sides.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    usual = -F.col("best.order") >= times * F.col("n")
    words = counts.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.order")).alias("form_n")
    )
    words = store(words, "word-forms")
    # Each step at least multiplies the count, so chains are short; they halve in every round.
    ends = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ends = store(ends, "word-roots")
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ends.join(further, "root", "left_semi").isEmpty():
            break
        ends = ends.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return words.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
