"""Find passages of test sets in documents, with a positional inverted index.

A passage is a run of words of a test item.  The index holds where each of the rarest words of
every passage occurs in the documents.  A list of places, moved back by the word's offset in the
passage, gives the places where the passage could begin.  Only those in which the lists of all
rare words agree are compared with the text.  All steps are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelrank.llm.common import saved, whole_text

#: Words of a passage whose places are intersected.
_RAREST = 2
#: Up to so many rows, a table is sent to all tasks rather than shuffled.
_SMALL = 200_000


def item_words(text: Column) -> Column:
    """Letters and digits, and all characters beyond ASCII, with A-Z in lower case.

    Each byte of the text is read as one character.  Lowering then also changes some bytes of
    characters beyond ASCII, yet different words stay different, and it is much faster than
    replacing the 26 letters.
    """
    plain = F.lower(F.decode(F.encode(text, "UTF-8"), "ISO-8859-1"))
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _sized(df: DataFrame, most: int = _SMALL) -> DataFrame:
    """``df``, to be broadcast in joins if it turns out to be small."""
    df = saved(df)
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def find_passages(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 0, text: str = "text", item: str = "item_id") -> DataFrame:
    """Add to ``doc_id`` what the document shares with the items' passages of ``size`` words.

    Returns for each row of ``docs``: ``doc_id``, ``n_words``, ``matches`` (``start``, ``size`` and
    ``items`` of each passage found, places counted in words from 0) and ``n_hit``, the number of words
    inside any of them.  An item of fewer words is one passage, one without words has none.

    With ``slack`` above 0, passages also match when every word stands up to so many words from its
    place, counted from the rarest one.  Null texts have no words, repeated rows are treated alike,
    items without an id are found but not named, and an empty table on either side finds nothing.
    """
    docs = docs.select(F.col("doc_id"), whole_text(text).alias("text"))
    of_items = items.select(F.col(item).cast("string").alias("item"), item_words(whole_text(text)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    passages = of_items.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("passage"))
    passages = saved(passages.groupBy("passage").agg(F.collect_set("item").alias("items")).withColumn("id", F.monotonically_increasing_id()))

    # Equal hashes of different documents only add places to look at.
    docs = docs.withColumn("doc", F.xxhash64("doc_id", "text"))
    places = docs.select("doc", F.posexplode(item_words(F.col("text"))).alias("place", "word"))
    words = passages.select("id", F.posexplode("passage").alias("offset", "word"))
    known = _sized(words.select("word").distinct())
    counts = _sized(places.select("word").join(known, "word").groupBy("word").agg(F.count("*").alias("n")))
    # Without one of its words in any document, a passage doesn't occur.
    of_passage = Window.partitionBy("id")
    rare = words.join(counts, "word", "left").withColumns({
        "rarity": F.row_number().over(of_passage.orderBy("n", "word", "offset")), "missing": F.count_if(F.col("n").isNull()).over(of_passage)})
    rare = saved(rare.where((F.col("missing") == 0) & (F.col("rarity") <= _RAREST)).select("id", "offset", "word", "rarity"))

    terms = _sized(rare.select("word").distinct().withColumn("term", F.monotonically_increasing_id()))
    index = saved(places.join(terms, "word").select("term", "doc", "place"))
    begins = F.col("place") - F.col("offset")
    if slack:
        begins = F.explode(F.when(F.col("rarity") == 1, F.array(begins)).otherwise(F.sequence(begins - slack, begins + slack)))
    lists = index.join(_sized(rare.join(terms, "word").select("term", "id", "offset", "rarity")), "term")
    lists = lists.select("doc", "id", "rarity", begins.alias("start")).where("start >= 0")
    all_lists = F.expr("bit_or(shiftleft(1, rarity))").alias("lists")
    agreed = lists.groupBy("doc", "id", "start").agg(all_lists).join(_sized(rare.groupBy("id").agg(all_lists)), ["id", "lists"])
    agreed = saved(agreed.select("doc", "id", "start"))

    # Only documents in which lists agree have to meet the passages.
    candidates = _sized(agreed.select("doc").distinct(), 10 * _SMALL)
    likely = agreed.join(_sized(passages), "id").groupBy("doc").agg(F.collect_list(F.struct("start", "passage", "items")).alias("likely"))
    of_row = [F.col("doc_id"), item_words(F.col("text")).alias("words")]
    rows = docs.join(candidates, "doc", "left_semi").select("doc", *of_row).join(likely, "doc")

    def occurs(x: Column) -> Column:
        if not slack:
            return F.slice("words", x["start"] + 1, F.size(x["passage"])) == x["passage"]
        begin = lambda k: F.greatest(x["start"] + k + 1 - slack, F.lit(1))
        near = lambda k: F.slice("words", begin(k), F.greatest(x["start"] + k + 2 + slack - begin(k), F.lit(0)))
        return F.forall(F.transform(x["passage"], lambda w, k: F.array_contains(near(k), w)), lambda fits: fits)

    found = F.transform(F.filter("likely", occurs), lambda x: F.struct(x["start"].alias("start"), F.size(x["passage"]).alias("size"), x["items"].alias("items")))
    rows = rows.select("doc_id", F.size("words").cast("long").alias("n_words"), F.sort_array(found).alias("matches"))
    others = docs.join(candidates, "doc", "left_anti").select(*of_row)
    nothing = F.array().cast(rows.schema["matches"].dataType)
    rows = rows.union(others.select("doc_id", F.size("words").cast("long"), nothing))
    return rows.withColumn("n_hit", _covered(F.col("matches"), F.col("n_words")))


def _covered(matches: Column, n_words: Column) -> Column:
    """How many words lie inside matches, which are in the order of their starts."""
    def add(state: Column, x: Column) -> Column:
        end = F.least(x["start"] + x["size"], n_words)
        until = F.greatest(state["until"], end)
        return F.struct((state["n"] + until - F.greatest(state["until"], F.least(x["start"], until))).alias("n"), until.alias("until"))

    zero = F.lit(0).cast("long")
    return F.aggregate(matches, F.struct(zero.alias("n"), zero.alias("until")), add, lambda state: state["n"])
