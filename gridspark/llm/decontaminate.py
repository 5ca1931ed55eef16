"""Benchmark passages in training documents, found through a positional inverted index.

A test item's passages are its windows of consecutive words. The index holds
postings (term, document, position) of the training tokens that a search can
start from: the rarest terms of each window. A window occurs only where the
posting lists of its rarest terms, each shifted by the term's place in the
item, meet; there the remaining words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.texts import lower_ascii, row_key
from gridspark.session import Staging

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """array<string>: runs of letters, digits and non-ASCII characters; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS), lambda w: w != "")


def term_counts(docs: DataFrame, terms: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each of `terms` occurs in all documents (0 if never)."""
    tokens = docs.select(F.explode(words(F.col(text_col))).alias("word")).select(F.lower("word").alias("term"))
    found = tokens.join(terms, "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    return terms.join(found, "term", "left").select("term", F.coalesce("count", F.lit(0)).alias("count"))


def postings(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The positional index: one row (term, doc, pos) for each place where one of `terms` stands."""
    tokens = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("doc"), F.posexplode(words(F.col(text_col))).alias("pos", "word"))
    # Lower case depends on the letters around (a Greek sigma at the end of a word), so each word is taken by itself, as in items.
    return tokens.select("doc", "pos", F.lower("word").alias("term")).join(terms, "term", "left_semi").select("term", "doc", "pos")


def rarest_terms(items: DataFrame, counts: DataFrame, window: int, lists: int = 2) -> DataFrame:
    """(item, pos, term): the places in each item from which a search starts.

    They are the `lists` rarest words of every window; windows that overlap
    mostly share them.
    """
    places = items.select("item", F.size("words").alias("size"), F.posexplode("words").alias("pos", "word"))
    counted = places.select("item", "size", "pos", F.lower("word").alias("term")).join(counts, "term")
    by_place = counted.groupBy("item", "size").agg(F.sort_array(F.collect_list(F.struct("pos", "count", "term"))).alias("places"))
    starts = F.sequence(F.lit(1), F.greatest(F.col("size") - window + 1, F.lit(1)))
    rarest = F.transform(
        starts,
        lambda s: F.slice(
            F.array_sort(F.transform(F.slice("places", s, window), lambda p: F.struct(p["count"], p["pos"], p["term"].alias("term")))), 1, lists
        ),
    )
    return by_place.select("item", F.inline(F.array_distinct(F.flatten(rarest)))).select("item", "pos", "term")


def phrase_matches(
    docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
) -> DataFrame:
    """(doc, item_id, positions): where windows of `items` occur in documents, as the word positions they cover.

    A window is `window` consecutive words of an item's text, or all words of
    a shorter one. With `slack` 0 it must occur word for word (A-Z and a-z are
    alike). With a larger `slack` its rarest words may also stand that many
    words nearer to or further from each other: such proximity matches cover
    the rarest words themselves. Null and empty texts and items match nothing;
    items repeated under one id count once.
    """
    staging = Staging(docs.sparkSession)
    tested = staging.write(
        items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item_id"), words(lower_ascii(F.col(text_col))).alias("words"))
        .where(F.size("words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "words"))
    )
    terms = tested.select(F.explode("words").alias("word")).select(F.lower("word").alias("term")).distinct()
    counts = staging.write(term_counts(docs, staging.write(terms), text_col))
    starts = staging.write(rarest_terms(tested, counts, window))
    index = staging.write(postings(docs, starts.select("term").distinct(), id_col, text_col))
    aligned = index.join(starts.withColumnRenamed("pos", "at"), "term").select("doc", "item", "at", "pos", (F.col("pos") - F.col("at")).alias("shift"))
    needed = F.least(F.size("words"), F.lit(window), F.lit(2))
    if slack:
        near = aligned.select("doc", "item", "at", "pos", F.explode(F.sequence(F.col("shift") - slack, F.col("shift") + slack)).alias("shift"))
        met = near.groupBy("doc", "item", "shift").agg(F.collect_set("at").alias("ats"), F.collect_set("pos").alias("positions"))
        return met.join(tested, "item").where(F.size("ats") >= needed).select("doc", "item_id", "positions")
    met = aligned.groupBy("doc", "item", "shift").agg(F.count(F.lit(1)).alias("lists"))
    candidates = met.join(tested.select("item", "words"), "item").where(F.col("lists") >= needed)
    passages = candidates.groupBy("doc").agg(F.collect_list(F.struct("item", "shift", F.size("words").alias("size"))).alias("found"))
    texts = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("doc"), F.col(text_col).alias("text"))
    cut = F.transform(
        "found",
        lambda f: F.struct(
            f["item"].alias("item"), f["shift"].alias("shift"), F.greatest(-f["shift"], F.lit(0)).alias("skip"),
            F.slice("tokens", F.greatest(f["shift"], F.lit(0)) + 1, f["size"] + F.least(f["shift"], F.lit(0))).alias("passage"),
        ),
    )
    read = texts.join(passages, "doc").select("doc", "found", words(F.col("text")).alias("tokens")).select("doc", F.inline(cut))
    same = F.transform("words", lambda w, i: F.coalesce(w == lower_ascii(F.get("passage", i - F.col("skip"))), F.lit(False)))
    compared = read.join(tested, "item").select("doc", "item_id", "shift", same.alias("same"), F.least(F.size("words"), F.lit(window)).alias("n"))
    whole = F.filter(
        F.sequence(F.lit(0), F.size("same") - F.col("n")), lambda s: F.forall(F.slice("same", s + 1, F.col("n")), lambda x: x)
    )
    covered = F.array_distinct(F.flatten(F.transform(whole, lambda s: F.sequence(s + F.col("shift"), s + F.col("shift") + F.col("n") - 1))))
    return compared.select("doc", "item_id", covered.alias("positions")).where(F.size("positions") > 0)


def contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Every document's id with its number of words, the words inside exact matches (n_hit) and the matched items."""
    matches = Staging(docs.sparkSession).write(phrase_matches(docs, items, window, 0, id_col, text_col, item_col))
    hit = matches.select("doc", F.explode("positions").alias("pos")).distinct().groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit"))
    which = matches.groupBy("doc").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    sized = docs.select(F.col(id_col), row_key(F.col(id_col), F.col(text_col)).alias("doc"), F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    return sized.join(hit.join(which, "doc"), "doc", "left").select(
        id_col, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without any exact match, with all their columns."""
    hit = phrase_matches(docs, items, window, 0, id_col, text_col).select("doc").distinct()
    return docs.join(hit, row_key(docs[id_col], docs[text_col]) == hit["doc"], "left_anti")
