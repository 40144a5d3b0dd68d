"""Finding benchmark passages in training documents, with some words replaced or not.

A mask selects some of a few consecutive words and ignores the others. The
selected words of every place in the benchmark and in the documents are hashed
and joined, so a replaced word at an ignored place does not prevent a hit.
Around each hit both texts are compared word by word. All steps are column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.storage import stored
from tidelake.workspace import new_run_folder

#: Word positions that each mask looks at. Whichever three words of an item with 14 or more are replaced, some mask avoids them.
MASKS = ((0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 6, 8), (0, 1, 3, 9, 10), (0, 1, 5, 6, 8))
#: Equal words that make a leak; all words of a shorter item.
MIN_EQUAL = 10
#: In an overlap an equal word counts 2 and a different one -3, so at least 60 % are equal.
EQUAL, DIFFERENT = 2, -3
#: Rows up to which a table of seeds or hits is sent to all executors; beyond it both sides are shuffled.
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame) -> DataFrame:
    """The stored table ``df``, marked for broadcast if its row count allows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words: runs of letters, marks and digits, lower-cased. Null has none."""
    found = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
    return F.transform(found, lambda word: F.xxhash64(word))


def seeds(df: DataFrame, hashes: str) -> DataFrame:
    """One row for each mask and place: the columns of ``df`` but ``hashes``, with ``seed`` and its word number ``at``.

    Places become rows before they are hashed, since Spark compiles
    expressions over rows but not those inside an array function.
    """
    kept = [name for name in df.columns if name != hashes]
    places = F.size(hashes) - min(map(max, MASKS))
    at_each = df.select(*kept, hashes, F.explode(F.when(places > 0, F.sequence(F.lit(0), places - 1))).alias("at"))

    def hashed(number: int, mask: tuple[int, ...]) -> Column:
        return F.when(F.col("at") + max(mask) < F.size(hashes), F.xxhash64(F.lit(number), *[F.get(hashes, F.col("at") + step) for step in mask]))

    each = F.array(*[hashed(number, mask) for number, mask in enumerate(MASKS)])
    return at_each.select(*kept, F.explode(each).alias("seed"), "at").filter("seed is not null")


def overlap(document: Column, item: Column, shift: Column) -> Column:
    """The best stretch of equal words with document word i against item word i - shift: best_start, best_stop, best_equal.

    A running score gives up a stretch when it falls below zero. If that leaves
    too few words for a leak, all equal words count, from the first to the
    last, provided that they are enough of the whole item.
    """
    start, skipped = F.greatest(shift, F.lit(0)), F.greatest(-shift, F.lit(0))
    length = F.least(F.size(document) - start, F.size(item) - skipped)
    same = F.zip_with(F.slice(document, start + 1, length), F.slice(item, skipped + 1, length), lambda a, b: a == b)
    names = ["at", "begun", "score", "equal", "best", "best_start", "best_stop", "best_equal", "first", "stop", "total"]

    def state(*values: Column) -> Column:
        return F.struct(*[value.cast("int").alias(name) for name, value in zip(names, values)])

    def follow(s: Column, equal: Column) -> Column:
        anew = s.score <= 0
        begun = F.when(anew, s.at).otherwise(s.begun)
        score = F.greatest(s.score, F.lit(0)) + F.when(equal, EQUAL).otherwise(DIFFERENT)
        count = F.when(anew, 0).otherwise(s.equal) + equal.cast("int")
        better = score > s.best
        best = [F.when(better, new).otherwise(old) for new, old in ((score, s.best), (begun, s.best_start), (s.at + 1, s.best_stop), (count, s.best_equal))]
        whole = [F.when(equal & (s.total == 0), s.at).otherwise(s.first), F.when(equal, s.at + 1).otherwise(s.stop), s.total + equal.cast("int")]
        return state(s.at + 1, begun, score, count, *best, *whole)

    def finish(s: Column) -> Column:
        whole = (s.best_equal < MIN_EQUAL) & (EQUAL * s.total + DIFFERENT * (F.size(item) - s.total) >= 0)
        pairs = ((s.first, s.best_start), (s.stop, s.best_stop), (s.total, s.best_equal))
        return F.struct(*[F.when(whole, a).otherwise(b).alias(name) for (a, b), name in zip(pairs, ("best_start", "best_stop", "best_equal"))])

    return F.aggregate(same, state(start, start, *[F.lit(0)] * 9), follow, finish)


def leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item (columns item_id, text).

    One row per document and item: doc_id, text_hash (of the document's text),
    item_id, first_word and after_word of the passage in the document, and
    equal_words. Items with fewer words than the shortest mask spans, and null
    or empty texts, match nothing. Repeated rows give one result.
    """
    folder = new_run_folder(docs.sparkSession, "leaks")
    items = stored(benchmark.select("item_id", word_hashes(F.col("text")).alias("item")).distinct(), f"{folder}/items")
    targets = stored(seeds(items, "item").withColumnRenamed("at", "item_at").distinct(), f"{folder}/seeds")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    found = seeds(rows.select("doc_id", "text_hash", word_hashes(F.col("text")).alias("words")), "words")
    hits = found.join(small(targets), "seed").select("doc_id", "text_hash", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    # One row per document and item: repetitive texts meet at as many shifts as they have words.
    hits = hits.distinct().groupBy("doc_id", "text_hash", "item_id").agg(F.collect_list("shift").alias("shifts"))
    hits = stored(hits, f"{folder}/hits")
    texts = rows.join(small(hits.select("text_hash").distinct()), "text_hash", "left_semi").dropDuplicates(["doc_id", "text_hash"])
    hashed = texts.select("text_hash", F.col("doc_id").alias("id"), word_hashes(F.col("text")).alias("words"))
    pairs = hits.join(hashed, (hits.text_hash == hashed.text_hash) & hits.doc_id.eqNullSafe(hashed.id)).drop(hashed.text_hash).join(items, "item_id")
    at_shift = F.transform("shifts", lambda shift: overlap(F.col("words"), F.col("item"), shift))
    enough = F.filter(at_shift, lambda o: o.best_equal >= F.least(F.lit(MIN_EQUAL), F.size("item")))
    most = F.array_max(F.transform(enough, lambda o: F.struct(o.best_equal, (-o.best_start).alias("back"), o.best_stop)))
    best = pairs.select("doc_id", "text_hash", "item_id", most.alias("o")).filter("o is not null")
    return best.select("doc_id", "text_hash", "item_id", (-F.col("o.back")).alias("first_word"), F.col("o.best_stop").alias("after_word"), F.col("o.best_equal").alias("equal_words"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, unchanged."""
    found = stored(leaks(docs, benchmark, doc_id, text).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct(), new_run_folder(docs.sparkSession, "leaking"))
    return docs.join(small(found), (F.xxhash64(docs[text]) == F.col("_hash")) & docs[doc_id].eqNullSafe(F.col("_id")), "left_anti")
