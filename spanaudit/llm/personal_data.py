"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Beyond them, information theory decides which other words disclose a value or
a telling part of it, such as the domain of an address: their pointwise mutual
information, estimated from the lines and texts of the whole corpus they share,
is the part of the value's information content that the word reveals. A word
that reveals nearly all of it is as good as the value and is treated like it.
Everything here is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanaudit.llm.storage import store

#: The share of a value's information that a word may reveal.
MAX_DISCLOSURE = 0.9
#: Taken off the number of places that a word and a value share, as a few of them may be chance. It matters less the more there are.
DISCOUNT = 0.5
#: Words to look up that are sent to every task, at most (about 20 MB); more are joined by a shuffle.
BROADCAST_WORDS = 500_000
#: The same for hashes of repeated lines and texts (about 50 MB).
BROADCAST_PLACES = 2_000_000

# Runs are matched possessively and begin at their first character, so a long run without a match costs one pass. \G lets a match begin right after the one before it.
_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Whole runs of 14 to 19 digits, each with at most one blank or hyphen before it.
_CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ["email", "ip", "card", "phone", "term"]
_WORD_BREAK = r"[^\p{L}\p{N}]+"


def _matches(text: Column, pattern: Column, kind: int) -> Column:
    """Array of (start, kind, end, value) of all matches, in code points."""
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def add(done: Column, value: Column) -> Column:
        begin = done["at"] + F.length(F.get(gaps, F.size(done["spans"])))
        end = begin + F.length(value)
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(found, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add)["spans"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def pattern_spans(text: Column) -> Column:
    """Array of the personal data that patterns find, by start, then kind; null text has none."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def part_fits(part: Column) -> Column:
        number = F.ltrim(part, F.lit("0"))
        return (F.length(number) < 3) | ((F.length(number) == 3) & (number <= "255"))

    parts = [
        F.when(F.contains(text, F.lit("@")), _matches(text, F.lit(_EMAIL), 0)),
        F.when(text.rlike(_IP), F.filter(_matches(text, F.lit(_IP), 1), lambda s: F.forall(F.split(s["value"], r"\."), part_fits))),
        F.when(text.rlike(_CARD), F.filter(_matches(text, F.lit(_CARD), 2), lambda s: F.call_function("luhn_check", _digits(s["value"])))),
        F.when(F.contains(text, F.lit("+")), F.filter(_matches(text, F.lit(_PHONE), 3), lambda s: F.length(_digits(s["value"])).between(10, 15))),
    ]
    return F.array_sort(F.concat(*[F.coalesce(p, none) for p in parts]))


def _words(line: Column) -> Column:
    return F.array_distinct(F.split(F.lower(line), _WORD_BREAK))


def _protected(span: Column) -> Column:
    """A value and the parts of it that many values share: local part and domain, network, issuer, or dialling prefix."""
    value, kind = F.lower(span["value"]), span["kind"]
    digits = _digits(value)
    return (
        F.when(kind == 0, F.array(value, F.concat(F.substring_index(value, "@", 1), F.lit("@")), F.concat(F.lit("@"), F.substring_index(value, "@", -1))))
        .when(kind == 1, F.array(value, F.concat(F.substring_index(value, ".", 3), F.lit("."))))
        .when(kind == 2, F.array(digits, F.substring(digits, 1, 6)))
        .otherwise(F.array(F.concat(F.lit("+"), digits), F.concat(F.lit("+"), F.substring(digits, 1, 6))))
    )


def disclosing_words(docs: DataFrame) -> DataFrame:
    """Words that reveal a protected value or a part of it: word, value, disclosure (share of the value's information).

    Words of three letters or more are judged by the lines they share with a
    value, and by the whole texts. Equal lines and equal texts count once, so
    copies are no evidence. In a text of many lines words meet by chance, so
    sharing texts needs more of them. Words inside a value are not beside it.
    """
    whole = docs.where("text is not null").select(F.lit(True).alias("whole"), F.col("text").alias("place"))
    places = whole.union(whole.select(F.lit(False), F.explode(F.split("place", "\n"))))
    # Only places whose hash occurs again can be copies, so only their texts are shuffled.
    hashed = places.withColumn("id", F.xxhash64("whole", "place"))
    again = store(hashed.groupBy("id").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("id"), "repeated-places")
    again = F.broadcast(again) if again.count() <= BROADCAST_PLACES else again
    single = hashed.join(again, "id", "left_anti").select("whole", "place")
    copied = hashed.join(again, "id", "left_semi").select("whole", "place").distinct()
    # The empty word stands for every place.
    used = single.union(copied).select("whole", F.explode(F.array_union(_words(F.col("place")), F.array(F.lit("")))).alias("word"))
    used = used.where((F.length("word") > 2) | (F.col("word") == ""))
    used = store(used.groupBy("whole", "word").agg(F.count(F.lit(1)).alias("word_places")), "word-places")
    total = {r["whole"]: r["word_places"] for r in used.where("word = ''").collect()}
    texts, lines = float(total.get(True, 1)), float(total.get(False, 1))

    place = F.col("place")
    marked = places.where(F.contains(place, F.lit("@")) | F.contains(place, F.lit("+")) | place.rlike(_IP) | place.rlike(_CARD)).distinct()
    marked = marked.select("whole", "place", pattern_spans(place).alias("spans")).where(F.size("spans") > 0)
    beside = F.aggregate("spans", place, lambda left, s: F.replace(left, s["value"], F.lit(" ")))
    values = F.array_distinct(F.flatten(F.transform("spans", _protected)))
    marked = store(marked.select("whole", F.xxhash64("place").alias("id"), _words(beside).alias("words"), values.alias("values")), "protected-places")
    held = marked.select("whole", "id", F.explode("values").alias("value"))
    known = store(held.groupBy("whole", "value").agg(F.count(F.lit(1)).alias("value_places")), "protected-values")

    number = F.when(F.col("whole"), texts).otherwise(lines)
    information = F.greatest(F.log(number / F.col("value_places")), F.lit(1e-9))
    # As many more places without the value are assumed as a text has lines besides one.
    chance = F.when(F.col("whole"), max(lines / texts - 1, 0.0)).otherwise(0.0)

    def disclosure(both: Column) -> Column:
        return 1 + F.log((both - DISCOUNT) / (F.col("word_places") + chance)) / information

    near = marked.select("whole", "id", F.explode("words").alias("word")).where(F.length("word") > 2).join(used, ["whole", "word"])
    pairs = near.join(held.join(known, ["whole", "value"]), ["whole", "id"])
    # A word too common to disclose the value even if it were at all its places need not be counted with it.
    pairs = pairs.where(disclosure(F.least("value_places", "word_places")) >= MAX_DISCLOSURE)
    pairs = pairs.groupBy("whole", "word", "value", "word_places", "value_places").agg(F.count(F.lit(1)).alias("both"))
    found = pairs.select("word", "value", disclosure(F.col("both")).alias("disclosure")).where(F.col("disclosure") >= MAX_DISCLOSURE)
    return found.groupBy("word", "value").agg(F.max("disclosure").alias("disclosure"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """docs with spans: array of (start, kind, end, value) of pattern matches and disclosing words.

    Needs doc_id and text; start and end are code points, end exclusive; kind
    indexes KINDS. Words that overlap a pattern match are part of it and not
    listed. Null and empty texts have no spans; all rows and columns stay,
    but a column named spans is replaced.
    """
    words = store(disclosing_words(docs).select("word").distinct(), "disclosing-words")
    number = words.count()
    base = docs.withColumn("spans", pattern_spans(F.col("text")))
    if number == 0:
        return base
    wanted = F.broadcast(words) if number <= BROADCAST_WORDS else words
    # Which of the words a text holds, so that it is searched for these alone.
    held = docs.select(F.xxhash64("text").alias("twin"), F.explode(_words(F.col("text"))).alias("word")).join(wanted, "word")
    held = held.groupBy("twin").agg(F.array_sort(F.collect_set("word")).alias("held words"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("held words", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    found = F.filter(_matches(F.col("text"), pattern, 4), lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    joined = base.withColumn("twin of text", F.xxhash64("text")).join(held, F.col("twin of text") == F.col("twin"), "left")
    return joined.withColumn("spans", F.when(F.col("held words").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", found)))).select(*base.columns)


def sanitise(docs: DataFrame) -> DataFrame:
    """docs with every span of personal data replaced by its kind in angle brackets; columns as given."""
    marked = find_personal_data(docs)
    kinds = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def piece(k: Column) -> Column:
        # Overlapping matches of two kinds are one gap.
        before = F.coalesce(F.array_max(F.transform(F.slice("spans", 1, k), lambda s: s["end"])), F.lit(0))
        begin = F.coalesce(F.get("spans", k)["start"], F.length("text"))
        return F.concat(F.substring(F.col("text"), before + 1, F.greatest(begin - before, F.lit(0))), F.coalesce(F.get(kinds, F.get("spans", k)["kind"]), F.lit("")))

    clean = F.array_join(F.transform(F.sequence(F.lit(0), F.size("spans")), piece), "")
    return marked.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))).select(*[c for c in docs.columns])


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, a digest of the pattern matches, and all spans as kind:start:end."""
    marked = find_personal_data(docs.select("doc_id", "text"))
    kinds = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind))

    return marked.select(
        "doc_id",
        *[number(k).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
