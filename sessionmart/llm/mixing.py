"""Mixing sources to target weights, with DataFrame operations only.

The words of each source, its documents one after another, form a stream that
is packed into blocks of a fixed length.  Output shards have a fixed number of
slots, one block each.  Slots are dealt to sources by a pseudorandom permutation
of all slots: the source counts of a shard are a multinomial draw, conditioned
on the totals so that every source meets its target.  The n-th slot of a source
goes through that source's own permutation of block numbers, anew for each pass
over the source, and the blocks are joined by number.  Of the last block that a
source gives, the mix takes as many words as the target still asks for.

Target shares follow the weights, but no source is taken more than
``max_repeats`` times; what it can't take goes to the others by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionmart.config import scratch_folder

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 64
SHARD_SLOTS = 1024
TASK_SLOTS = 50_000
WORD = r"[^\x20\x09-\x0D]+"
ROUNDS = 24


def permuted(index: Column, count: Column, *seed: Column, back: bool = False) -> Column:
    """Where a pseudorandom permutation of 0 .. count - 1, chosen by the seed, puts an index, or with ``back`` comes from.

    A swap-or-not shuffle: each round pairs up all places by a random sum and
    swaps each pair or not, by a random bit of its own.
    """
    turns = (ROUNDS, 1) if back else (1, ROUNDS)

    def swap_or_not(place: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(turn, *seed), count) - place, count)
        return F.when(F.xxhash64(F.greatest(place, other), turn, *seed) < 0, other).otherwise(place)

    return F.aggregate(F.sequence(*map(F.lit, turns)), index.cast("long"), swap_or_not)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources in code point order, null last, get the weights in turn.  Raising a
    common level until the targets fill the mix, each source stopping at its
    limit, is the same as sharing out the excess again and again.
    """
    by_name, everything = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.select("source", "source_size", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("weight"))
    limit = F.col("source_size") * float(max_repeats)
    by_level = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    stopped = F.coalesce(F.sum(limit).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    mix = F.sum("source_size").over(everything) * share
    levels = totals.select("*", ((mix - stopped) / open_weight).alias("level"), (limit / F.col("weight")).alias("own_limit"))
    # Of the levels that the source itself allows, the first in order is the highest.
    reached = F.max(F.when(F.col("level") <= F.col("own_limit"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(limit, F.coalesce(reached * F.col("weight"), limit)).alias("target"))


def _placed(sizes: DataFrame) -> DataFrame:
    """Add ``start``, the words of the source before each row.

    Positions are summed in hash buckets of limited size and then across them,
    so a source with a third of all rows isn't sorted in one task.  Rows are placed
    by id and text, however they are split over files and tasks; only equal rows
    can change places.
    """
    buckets = 64 + sizes.count() // 50_000
    rows = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(buckets)))
    totals = rows.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("number", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("number", "bucket").orderBy("doc_id", "text_hash", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inner", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(offsets, ["number", "bucket"])
        .withColumn("start", F.col("earlier") + F.col("inner"))
        .drop("bucket", "earlier", "inner")
    )


def dealt_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """One row per output slot: (number, pass, block, take, shard, slot) for sources (number, source_size, target).

    ``take`` is how many words of its block a slot takes; all but a source's last
    slot take them all, so a source gives exactly its target.
    """
    counted = targets.where("source_size > 0").select(
        "number",
        F.ceil(F.col("source_size") / block_words).alias("blocks"),
        F.col("source_size"),
        F.floor(F.round("target") / F.col("source_size")).alias("passes"),
        F.round("target").cast("long").alias("words"),
    )
    # In the last pass all blocks are full but one, which stands at a known place.
    missing = F.col("blocks") * block_words - F.col("source_size")
    short_at = permuted(F.col("blocks") - 1, F.col("blocks"), F.col("number"), F.col("passes"), back=True)
    counted = counted.select("*", missing.alias("missing"), short_at.alias("short_at"), (F.col("words") - F.col("passes") * F.col("source_size")).alias("rest"))
    given = lambda slots: slots * block_words - F.when(F.col("short_at") < slots, F.col("missing")).otherwise(0)
    least = F.ceil(F.col("rest") / block_words)
    counted = counted.withColumn("last", F.when(given(least) < F.col("rest"), least + 1).otherwise(least))
    counted = counted.withColumn("slots", F.col("passes") * F.col("blocks") + F.col("last")).withColumn("last_take", F.col("rest") - given(F.col("last") - 1))
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("first", F.coalesce(F.sum("slots").over(earlier), F.lit(0))).withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
    tasks = 1 + (counted.agg(F.sum("slots")).first()[0] or 0) // TASK_SLOTS
    piece = 4096
    pieces = counted.where("slots > 0").withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / piece))))
    spread = pieces.repartition(tasks, "number", "piece")
    index = F.explode(F.sequence(F.col("piece") * piece, F.least(F.col("piece") * piece + piece, F.col("slots")) - 1))
    turns = spread.withColumn("index", index).withColumn("pass", F.floor(F.col("index") / F.col("blocks")))
    slot = permuted(F.col("first") + F.col("index"), F.col("all_slots"), F.lit("slots"))
    cut = (F.col("last") > 0) & (F.col("index") == F.col("slots") - 1)
    return turns.select(
        "number",
        "pass",
        permuted(F.col("index") % F.col("blocks"), F.col("blocks"), F.col("number"), F.col("pass")).alias("block"),
        F.when(cut, F.col("last_take")).otherwise(block_words).alias("take"),
        F.floor(slot / shard_slots).alias("shard"),
        (slot % shard_slots).alias("slot"),
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_slots: int = SHARD_SLOTS,
    carry: list[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` and the parts of them that the mix takes.

    The first table has each input row (or its columns ``carry``, among them
    ``doc_id`` and ``source``) as the struct ``record`` with its
    ``row`` number, ``size`` in words (null text: 0), ``source_size`` and the source's ``target``.
    The second has a row for each piece of a document in a slot: ``row``,
    ``shard``, ``slot``, ``pass``, ``from_word`` and ``words``.  Null is a source
    of its own.  The same rows give the same mix, however they are split over files.
    """
    spark: SparkSession = docs.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        folder = scratch_folder(spark, name)
        table.write.parquet(folder)
        return spark.read.schema(table.schema).parquet(folder)

    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    record = F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns])
    text_hash = F.xxhash64("text").alias("text_hash")
    rows = written(docs.select(record.alias("record"), F.monotonically_increasing_id().alias("row"), size.alias("size"), text_hash), "mixing")
    sizes = rows.select("row", "size", "text_hash", F.col("record.doc_id").alias("doc_id"), F.col("record.source").alias("source"))
    rows = rows.drop("text_hash")
    targets = source_targets(sizes, weights, share, max_repeats)
    targets = written(targets.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))), "mixing-targets")
    numbered = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    placed = _placed(numbered.select("row", "doc_id", "text_hash", "size", "number"))
    end = F.col("start") + F.col("size")
    covers = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    spans = placed.where("size > 0").withColumn("block", F.explode(covers))
    opens = F.greatest(F.col("start"), F.col("block") * block_words)
    spans = spans.select(
        "row",
        "number",
        "block",
        (opens - F.col("start")).alias("from_word"),
        (F.least(end, (F.col("block") + 1) * block_words) - opens).alias("words"),
        (opens - F.col("block") * block_words).alias("from_block"),
    )
    # Slots grow with the documents, whatever Spark makes of the few sources that they come from.
    slots = dealt_slots(targets, block_words, shard_slots).hint("merge")
    taken = spans.join(slots, ["number", "block"]).withColumn("words", F.least("words", F.col("take") - F.col("from_block"))).where("words > 0")
    sized = rows.join(numbered.select("row", "source_size", "target"), "row")
    return sized, taken.select("row", "shard", "slot", "pass", "from_word", "words")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents, with the columns of ``docs``: a row for each run of adjacent words that a pass takes.

    So a document taken whole is one row for each pass, and no text is joined
    across words left out.  The text keeps the white space after each word.
    """
    rows, taken = mix_sources(docs, **settings)
    earlier = Window.partitionBy("row", "pass").orderBy("from_word").rowsBetween(Window.unboundedPreceding, -1)
    left_out = F.col("from_word") - F.coalesce(F.sum("words").over(earlier), F.lit(0))  # the same all through a run
    runs = taken.withColumn("left_out", left_out).groupBy("row", "pass", "left_out").agg(F.min("from_word").alias("from_word"), F.sum("words").alias("n"))
    runs = runs.groupBy("row").agg(F.collect_list(F.struct("from_word", "n")).alias("runs"))
    partial = F.exists("runs", lambda r: r["n"] < F.col("size"))
    words = F.when(partial, F.regexp_extract_all("record.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0)))

    def cut(words: Column) -> Column:
        part = lambda r: F.array_join(F.slice(words, (r["from_word"] + 1).cast("int"), r["n"].cast("int")), "")
        return F.transform("runs", lambda r: F.when(r["n"] == F.col("size"), F.col("record.text")).otherwise(part(r)))

    # As the element of an array, the words are split once for all runs of a text.
    texts = F.flatten(F.transform(F.array(words), cut))
    mixed = rows.join(runs, "row").select("record", F.explode(texts).alias("mixed_text"))
    changed = {"text": F.col("mixed_text"), "n_chars": F.length("mixed_text").cast("long")}
    return mixed.select(*[changed.get(c, F.col(f"record.`{c}`")).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    docs = spark.read.parquet(f"{lake_dir}/documents.parquet").select("doc_id", "source", "text")
    rows, taken = mix_sources(docs, carry=["doc_id", "source"])
    counts = taken.groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.join(counts, "row", "left").select("record.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
