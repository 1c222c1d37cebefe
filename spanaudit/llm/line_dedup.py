"""Deletion of repeated line runs by a suffix array over line ids.

The corpus is read as sequences of line ids. Prefix doubling sorts their
suffixes: the ranks of a suffix and of the suffix h lines on, by h lines
each, give its rank by 2h lines. A suffix whose rank is unique can repeat
nothing and leaves at once. Suffixes left with equal ranks are the intervals
of the suffix array whose common prefix is a repeated run of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanaudit.llm.storage import store


def _line_id(line: F.Column) -> list[F.Column]:
    """Two hashes: 128 bits keep different lines apart in any corpus."""
    return [F.xxhash64(line).alias("id1"), F.xxhash64(F.lit(7), line).alias("id2")]


def _lines(docs: DataFrame) -> DataFrame:
    """doc (id and text hash) and its lines that aren't blank, each with its number, id and number of words."""
    ids = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), *_line_id(x), F.regexp_count(x, F.lit(r"\S+")).alias("words"), (F.trim(x) == "").alias("blank")))
    return docs.where("text is not null").select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("twin")).alias("doc"), F.filter(ids, lambda x: ~x.blank).alias("lines"))


def _sequences(texts: DataFrame, min_words: int) -> DataFrame:
    """The lines of each text in reading order (way 1) and backwards (way -1).

    seq (document and way), at (place in it), line, ids, last (line at which
    min_words are reached), depth (lines up to there) and full (whether the
    text goes that far).
    """
    lines = texts.select("doc", F.explode(F.array(F.lit(1), F.lit(-1))).alias("way"), "lines").select("doc", "way", F.explode("lines").alias("l"))
    lines = lines.select(F.struct("doc", "way").alias("seq"), (F.col("l.line") * F.col("way")).alias("order"), "l.*")
    # A row that repeats both id and text is the same document. One shuffle serves this and all that follows.
    lines = lines.repartition("seq").dropDuplicates(["seq", "order"])
    reading = Window.partitionBy("seq").orderBy("order")
    lines = lines.withColumn("at", F.row_number().over(reading)).withColumn("before", F.sum("words").over(reading) - F.col("words"))
    run = Window.partitionBy("seq").orderBy("before").rangeBetween(0, min_words - 1)
    return lines.select(
        "seq", "at", "line", "id1", "id2",
        F.last("line").over(run).alias("last"),
        F.count(F.lit(1)).over(run).alias("depth"),
        (F.sum("words").over(run) >= min_words).alias("full"),
    )


def _ranks(values: DataFrame) -> DataFrame:
    """Every distinct row that occurs more than once, with a new_rank in sorted order.

    Distinct values are counted before they are sorted, so a very common one
    is a single row. Row ids increase along the sorted partitions and serve
    as ranks; they are stored, since they hold within one evaluation only.
    """
    repeated = values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    return store(repeated.select(*[F.col(c).alias(f"by_{c}") for c in values.columns]).orderBy(*[f"by_{c}" for c in values.columns]).withColumn("new_rank", F.monotonically_increasing_id()), "line-ranks")


def _ranked(suffixes: DataFrame, by: list[str], ranks: DataFrame | None = None) -> DataFrame:
    """suffixes with their rank by the columns given; those of a unique rank leave."""
    same = [F.col(c).eqNullSafe(F.col(f"by_{c}")) for c in by]
    ranked = suffixes.join(ranks or _ranks(suffixes.select(*by)), same)
    return store(ranked.select("seq", "at", "line", "last", "depth", "full", F.col("new_rank").alias("rank")), "line-suffixes")


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines that are later copies: doc (id, hash of the text), first and last line (from 0).

    A run takes the fewest lines from some line on, or back from it, that
    hold min_words words; a longer repeated passage is the union of such
    runs. The first of equal runs, by doc_id, text hash and line, is the
    original and is not returned.
    """
    texts = _lines(docs)
    # Lines are counted once, and both ways of reading get ranks of their own.
    ranks = _ranks(docs.select(F.explode(F.split("text", "\n")).alias("line")).where(F.trim("line") != "").select(*_line_id(F.col("line"))))
    ranks = ranks.select("by_id1", "by_id2", F.explode(F.array(F.lit(1), F.lit(-1))).alias("by_way"), "new_rank").withColumn("new_rank", 2 * F.col("new_rank") + (F.col("by_way") > 0).cast("long"))
    suffixes = _ranked(_sequences(texts, min_words).withColumn("way", F.col("seq.way")), ["way", "id1", "id2"], ranks)
    known = 1
    # Every line kept holds a word, so depth is at most min_words and so are the lines to compare.
    while known < min_words:
        step = F.when(F.col("depth") > known, F.least(F.lit(known), F.col("depth") - known))
        there = suffixes.select(F.col("seq").alias("next_seq"), F.col("at").alias("next_at"), F.col("rank").alias("next_rank"))
        pairs = suffixes.withColumn("step", step).join(there, (F.col("seq") == F.col("next_seq")) & (F.col("at") + F.col("step") == F.col("next_at")), "left")
        # A suffix that must go on but whose continuation is unique repeats nothing.
        pairs = pairs.where("step is null or next_rank is not null")
        # Runs of unequal depth go on at unequal steps and are not the same.
        suffixes = _ranked(pairs, ["rank", "step", "next_rank"])
        known *= 2
    runs = suffixes.where("full").select("rank", F.col("seq.doc").alias("doc"), F.least("line", "last").alias("first"), F.greatest("line", "last").alias("last"))
    originals = runs.groupBy("rank").agg(F.min(F.struct("doc", "first", "last")).alias("original"))
    # Where a passage repeats on the spot, copies overlap the original; its own lines stay.
    beyond = F.when(F.col("doc") == F.col("original.doc"), F.greatest("first", F.col("original.last") + 1)).otherwise(F.col("first"))
    return runs.join(originals, "rank").select("doc", beyond.alias("first"), "last").where("first <= last")


def delete_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """docs without their later copies of line runs; columns as given, plus lines_removed.

    Needs doc_id and text. Each passage of whole lines with at least
    min_words words that occurs more than once, in one document or in several,
    stays where it occurs first. A document left without any line has an empty
    text. Null and empty texts stay as they are, and so do shorter repeats.
    Rows equal in doc_id and text count as one document and are all kept; a
    column named lines_removed is replaced.
    """
    by_line = Window.partitionBy("doc").orderBy("first", "last")
    reach = F.max("last").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    runs = repeated_runs(docs, min_words).withColumn("opens", F.coalesce(F.col("first") > reach, F.lit(True)).cast("int"))
    runs = runs.withColumn("passage", F.sum("opens").over(by_line)).groupBy("doc", "passage").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    cuts = runs.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("cuts"))

    names = [c for c in docs.columns if c != "lines_removed"]
    rows = docs.select(F.struct(*names).alias("row"), F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("twin")).alias("doc"))
    lines = F.split("row.text", "\n")

    def kept(k: F.Column) -> F.Column:
        begin = F.coalesce(F.get("cuts", k - 1)["last"] + 1, F.lit(0))
        end = F.coalesce(F.get("cuts", k)["first"], F.size(lines))
        return F.slice(lines, begin + 1, end - begin)

    text = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("cuts")), kept)), "\n")
    removed = F.aggregate("cuts", F.lit(0), lambda n, c: n + c["last"] - c["first"] + 1)
    return rows.join(cuts, "doc", "left").select(
        *[F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(text).alias("text") if c == "text" else F.col("row")[c].alias(c) for c in names],
        F.coalesce(removed, F.lit(0)).alias("lines_removed"),
    )
