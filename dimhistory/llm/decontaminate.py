"""Finding benchmark passages in training documents, also where some words were changed.

A spaced seed is a mask over eight successive words that hashes six of them and ignores
two. Every position of every document is hashed under the masks and looked up among the
hashes of the benchmark. Each hit says how the document and the benchmark item line up,
and the words around it are then compared one by one.

Together the two masks miss nothing: whichever two words of a run of 13 are replaced, one
of the masks still fits between them. A passage counts as leaked when it shares such a
run of 13 words with an item, at most two of them replaced.

Shorter items are looked up by runs of up to four words. Of 8 to 12 words one may be
replaced, since either the first four or the last four are then unchanged; items of fewer
words must appear as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.sources.tables import read_table

#: Word positions that each mask hashes.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
SPAN = 8
#: Words of a run that is compared, and how many of them must be equal.
RUN, EQUAL = 13, 11
#: Most successive words that find an item shorter than ``RUN``.
SHORT_SPAN = 4
#: Benchmark hashes, 28 bytes each, that are sent to every executor; more are joined by a shuffle.
BROADCAST_HASHES = 2_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(texts: DataFrame) -> DataFrame:
    """Every position ``at`` of ``words`` with its hash under each mask."""
    word = lambda offset: F.expr(f"get(words, at + {offset})")
    hashes = [F.xxhash64(F.lit(number), *map(word, mask)) for number, mask in enumerate(MASKS)]
    positions = F.when(F.size("words") >= SPAN, F.sequence(F.lit(0), F.size("words") - SPAN))
    return (
        texts.select("*", F.explode(positions).alias("at"))
        .select("*", F.stack(F.lit(len(MASKS)), *hashes).alias("seed"))
    )


def _short_seeds(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Every position ``at`` of ``words`` with the hash of the run of each length that begins there."""
    runs = [F.when(F.col("at") + n <= F.size("words"), F.xxhash64(F.lit(-n), *(F.expr(f"get(words, at + {i})") for i in range(n))))
            for n in lengths]
    positions = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.size("words") - 1))
    return (
        texts.select("*", F.explode(positions).alias("at"))
        .select("*", F.stack(F.lit(len(lengths)), *runs).alias("seed")).where("seed IS NOT NULL")
    )


def _short_index(items: DataFrame, lengths: list[int]) -> DataFrame:
    """The seeds of short items: their first words, and the last four of those that may have one replaced."""
    size = F.size("words")
    span = F.least(size, F.lit(SHORT_SPAN))
    ends = F.when(size < SPAN, F.array(F.lit(0))).otherwise(F.array(F.lit(0), size - SHORT_SPAN))
    seed = F.coalesce(*(F.when(span == n, F.xxhash64(F.lit(-n), *(F.expr(f"get(words, at + {i})") for i in range(n))))
                        for n in lengths))
    return items.select("*", F.explode(ends).alias("at")).select("*", seed.alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
               text: str = "text") -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    Returns one row per document id and item with ``doc_id``, ``item_id``, ``first_word`` (where the
    item would begin in the document, by word; negative if its start is missing) and
    ``equal_words``, at the best of all places. Other columns are not kept.

    Items of 8 to 12 words may have one word replaced; shorter ones must appear unchanged, so an
    item of a single word is found wherever that word stands. NULL and empty texts match
    nothing. Repeated rows give one result row.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), words(F.col(text)).alias("words")).distinct().withColumn(
        "item", F.xxhash64("item_id", "words"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), words(F.col(text)).alias("words"))

    def look_up(seeds_of: Callable[[DataFrame], DataFrame], item_seeds: DataFrame) -> DataFrame:
        index = item_seeds.select("seed", "item", F.col("at").alias("item_at"), F.size("words").alias("item_size"))
        place = (F.col("at") - F.col("item_at")).alias("first_word")
        if index.count() <= BROADCAST_HASHES:
            found = seeds_of(texts).join(F.broadcast(index), "seed").select("doc_id", "words", "item", "item_size", place)
        else:
            # Only hashes move; the words follow for the documents that have a hit.
            keyed = texts.withColumn("doc", F.xxhash64("doc_id", "words"))
            hits = seeds_of(keyed).select("seed", "doc", "at").join(index, "seed").select("doc", "item", "item_size", place)
            found = hits.distinct().join(keyed, "doc")
        around = F.slice("words", F.greatest("first_word", F.lit(0)) + 1, F.col("item_size"))
        return found.select("doc_id", "item", "first_word", around.alias("around"))

    hits = look_up(_seeds, _seeds(items.where(F.size("words") >= RUN)))
    short = items.where(F.size("words").between(1, RUN - 1))
    lengths = [row[0] for row in short.select(F.least(F.size("words"), F.lit(SHORT_SPAN))).distinct().collect()]
    if lengths:
        hits = hits.unionByName(look_up(lambda of: _short_seeds(of, lengths), _short_index(short, lengths)))
    # All hits of one place are one case. Grouping them also keeps the comparison below out of
    # the join, whose generated code would otherwise have to copy every document per position.
    cases = hits.groupBy("doc_id", "item", "first_word", F.xxhash64("around")).agg(F.any_value("around").alias("around")).join(
        items.withColumnRenamed("words", "item_words"), "item")
    lined_up = cases.withColumn("equal", F.expr("""
        transform(item_words, (word, i) ->
                  int(i + first_word >= 0 AND word <=> get(around, i + least(first_word, 0))))"""))
    run = F.least(F.size("equal"), F.lit(RUN))
    least = F.when(run < SPAN, run).when(run < RUN, run - 1).otherwise(EQUAL)
    leaks = lined_up.withColumns({"run": run, "least": least}).where(F.expr("""
        exists(sequence(0, size(equal) - run), start ->
               aggregate(slice(equal, start + 1, run), 0, (total, one) -> total + one) >= least)"""))
    equal_words = F.aggregate("equal", F.lit(0), lambda total, one: total + one)
    best = F.max(F.struct(equal_words.alias("equal_words"), (-F.col("first_word")).alias("place")))
    return leaks.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.place")).alias("first_word"), "best.equal_words")


def remove_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns. NULL ids stay."""
    leaking = find_leaks(docs.where("doc_id IS NOT NULL"), benchmark).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in the documents."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
