"""Mixing text sources to target weights, with DataFrame functions alone.

1. Each source's words form one stream, packed into blocks of fixed length.
2. The mix consists of output shards with a number of block slots each.  A
   shard gives every source the whole part of its expected slots and draws
   the slots that remain from a multinomial over the fractions.
3. A source's slots, numbered over all shards, run through its blocks again
   and again up to the limit of repeats.  A permutation of the indexes, with
   a step and a start that hashes choose for each source, sets their order.
4. Slots and documents meet in a join on source and block index.

Seeds are hashes of shard and source numbers, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.operators.running import running_total
from seawake.sources.store import materialize

SPACES = r"[\x20\x09-\x0D]+"
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
#: So many shards are drawn from one row of a source.
RUN_SHARDS = 1024
#: Among so many successive numbers one has no factor in common with a number below 2^62.
_NEIGHBOURS = 128
_HASHES = 1 << 52


def word_count(text):
    """Number of words of a text column; 0 for null."""
    body = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(body == "", 0).otherwise(F.size(F.split(body, SPACES))).cast("long")


def source_targets(sized: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source_no, source, source_size, target): the words that each source contributes.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, ... and share
    as many words as there are.  No target exceeds ``max_repeats`` times its
    source; what is cut off goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name).cast("long"))
               .withColumn("weight", (F.col("source_no") - 1) % 3 + 1)
               .withColumn("most", F.col("source_size") * max_repeats))
    # Sources reach their limits in this order; the level is found where one no longer does.
    full = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    every = Window.partitionBy()
    left = (F.sum("source_size").over(every)
            - F.coalesce(F.sum("most").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    level = left / F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "source_no", "level"))
    return (levels.withColumn("level", F.min(fits).over(every)["level"])
            .select("source_no", "source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def permutation_step(blocks, seed):
    """A step that visits each of ``blocks`` indexes once, chosen by the hash ``seed``; products stay in 64 bits."""
    def common_factor(number):
        pair = lambda a, b: F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
        # Euclid's remainders fall to 0 within 90 steps.
        return F.aggregate(F.sequence(F.lit(1), F.lit(90)), pair(blocks, number), lambda x, _: F.when(
            x["b"] == 0, x).otherwise(pair(x["b"], x["a"] % F.greatest(x["b"], F.lit(1)))))["a"]

    most = F.least(blocks, F.floor(F.lit(1 << 61) / blocks) - _NEIGHBOURS)
    low = F.floor(most * (0.2 + 0.6 * F.pmod(seed, F.lit(_HASHES)) / float(_HASHES)))
    return F.filter(F.sequence(low + 1, low + _NEIGHBOURS), lambda n: common_factor(n) == 1)[0]


def draw_slots(sources: DataFrame, max_repeats: int = MAX_REPEATS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """(shard, slot, source_no, block): which block of which source fills each slot of the mix.

    ``sources`` holds ``source_no``, ``blocks`` and ``slots``, the expected
    number of slots.  A source that is drawn beyond ``max_repeats`` rounds
    through its blocks leaves those few slots empty.  Shards are dealt to all
    tasks before their slots are made; a source has one row for each shard.
    """
    every = Window.partitionBy()
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = F.greatest(F.lit(1), F.ceil(F.sum("slots").over(every) / shard_slots))
    upto = Window.orderBy("source_no")
    planned = (sources.filter("slots > 0").withColumn("shards", shards)
               .withColumn("share", F.col("slots") / F.col("shards"))
               .withColumn("part", F.col("share") - F.floor("share"))
               .withColumn("high", F.sum("part").over(upto)).withColumn("low", F.col("high") - F.col("part"))
               .withColumn("parts", F.sum("part").over(every))
               .withColumn("step", permutation_step(F.col("blocks"), F.xxhash64("source_no", F.lit("step")))))
    run = F.col("run") * RUN_SHARDS
    per_shard = (planned.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("shards") - 1) / RUN_SHARDS))))
                 .repartition(tasks, "run")
                 .withColumn("shard", F.explode(F.sequence(run, F.least("shards", run + RUN_SHARDS) - 1))))
    # Each of a shard's remaining slots falls into the fraction of one source.
    draws = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.round("parts").cast("int"))), lambda i: (
        F.pmod(F.xxhash64("shard", i), F.lit(_HASHES)) / float(_HASHES)) * F.col("parts"))
    drawn = F.size(F.filter(draws, lambda x: (x >= F.col("low")) & (x < F.col("high"))))
    counted = per_shard.withColumn("n", (F.floor("share") + F.when(F.round("parts") >= 1, drawn).otherwise(0)).cast("long"))
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("shard").orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    return (counted.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .withColumn("at", F.coalesce(F.sum("n").over(inside), F.lit(0))).filter("n > 0")
            .repartition(tasks, "shard")
            .select("shard", "source_no", "blocks", "step", "first", "at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("i"))
            .withColumn("turn", F.col("first") + F.col("i"))
            .filter(F.col("turn") < F.col("blocks") * max_repeats)
            .select("shard", (F.col("at") + F.col("i")).alias("slot"), "source_no",
                    ((F.col("turn") % F.col("blocks") * F.col("step") + F.pmod(F.xxhash64("source_no"), "blocks"))
                     % F.col("blocks")).alias("block")))


def mix(docs: DataFrame, max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (doc_id, text, source), as (documents, parts).

    ``documents``: doc_id, size, source_size and target for every row.
    ``parts``: doc_id, first (word), words and repeats of each part of a text
    that the mix holds.  ``doc_id`` is unique and not null.  Texts that are
    null, empty or blank have size 0 and no parts; an empty table gives two
    empty ones.  A null source is a source of its own.
    """
    spark = docs.sparkSession
    sized = materialize(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                                           word_count(F.col("text")).alias("size")), "mix-sizes")
    sources = materialize(spark, source_targets(sized, max_repeats), "mix-sources")
    known = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target")
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = draw_slots(sources.filter("source_size > 0").select(
        "source_no", blocks.alias("blocks"), (blocks * F.col("target") / F.col("source_size")).alias("slots")), max_repeats)
    uses = slots.groupBy("source_no", "block").agg(F.count("*").alias("repeats"))
    placed = running_total(known.filter("size > 0").select("doc_id", "size", "source_no"),
                           ["source_no"], "size", "doc_id", "begin")
    parts = (placed.withColumn("block", F.explode(F.sequence(
                F.floor(F.col("begin") / block_words), F.floor((F.col("begin") + F.col("size") - 1) / block_words))))
             .withColumn("first", F.greatest(F.lit(0), F.col("block") * block_words - F.col("begin")))
             .withColumn("words", F.least("size", (F.col("block") + 1) * block_words - F.col("begin")) - F.col("first"))
             
             # There are as many blocks as text, though their number is not known in advance.
             .join(uses.hint("merge"), ["source_no", "block"]).select("doc_id", "first", "words", "repeats"))
    return known.select("doc_id", "size", "source_size", "target"), parts


def mixed_documents(docs: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with each text cut or repeated to what the mix takes of it; texts it leaves out go.

    A text's parts follow in order, first all parts taken once, then those
    taken twice, and so on.  White space inside a part stays as it was.
    """
    _, parts = mix(docs, max_repeats)
    taken = parts.groupBy(F.col("doc_id").alias("_id")).agg(
        F.array_sort(F.collect_list(F.struct("first", "words", "repeats"))).alias("_parts"))
    body = F.ltrim(F.col("text"), F.lit(" \t\n\x0b\x0c\r"))
    words = F.split(body, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    joined = docs.join(taken, docs["doc_id"] == taken["_id"])
    turns = F.sequence(F.lit(1), F.lit(max_repeats))
    ends = F.lit(" \t\n\x0b\x0c\r")

    def assembled(all_words):
        cut = lambda p: F.array_join(F.slice(all_words, (p["first"] + 1).cast("int"), p["words"].cast("int")), "")
        return F.array_join(F.transform(turns, lambda turn: F.rtrim(F.array_join(F.transform(
            F.filter("_parts", lambda p: p["repeats"] >= turn), cut), ""), ends)), "\n")

    # As a lambda's argument the words are split once, not once for each part.
    text = F.transform(F.array(words), assembled)[0]
    joined = joined.withColumn("text", F.rtrim(text, F.lit("\n")))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(*docs.columns)
