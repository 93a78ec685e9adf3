"""Mix text sources to target weights with an evenly spread schedule.

Each source's documents are shuffled into one stream of words, which is cut
into blocks of equal length.  The schedule's slots are spread over the sources
by van der Corput points: slot i belongs to the source whose share of the unit
interval holds the point i.  Every stretch of the schedule therefore has nearly
the wanted mixture.  The n-th slot of a source reads the source's n-th block;
a source that gives more than it holds starts its stream again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.ordering import running_in_order, running_totals, stretches_for

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
CELLS = 4096


def word_count(text: Column) -> Column:
    """Words between blanks, tabs and line breaks; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = (3.0, 1.0, 2.0)
) -> DataFrame:
    """Words to take from each source.  ``sizes``: source, size; one row a source.

    Sources in order of code point, null last, take the ``weights`` in turn and
    share ``share`` times all words.  A source gives at most ``most`` times its
    size; what it can't give goes to the others by weight.  Adds number,
    weight, target (double) and quota (target in whole words).
    """
    numbered = running_in_order(sizes, [F.col("source").isNull(), F.col("source")], F.lit(1), "number")
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighted = numbered.withColumn(
        "weight", F.element_at(turns, (F.col("number") % len(weights) + 1).cast("int"))
    ).checkpoint(eager=True)
    total = weighted.agg(F.sum("size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        at_limit = F.col("size") * most <= F.col("weight") * level
        state = weighted.agg(
            F.sum(F.when(at_limit, F.col("size") * most)).alias("given"),
            F.sum(F.when(~at_limit, F.col("weight"))).alias("free"),
            F.count(F.when(at_limit, 1)).alias("full"),
        ).first()
        if state.full == full or not state.free:
            break
        full, level = state.full, (share * total - (state.given or 0.0)) / state.free
    target = F.least(F.col("size") * most, F.col("weight") * level)
    return weighted.withColumn("target", target).withColumn("quota", F.round("target").cast("long"))


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """The schedule: slot, number (of the source) and block, the slot's place among the source's slots."""
    spark = targets.sparkSession
    held = running_in_order(targets.filter("quota > 0"), [F.col("number")], F.col("quota"), "low").withColumn(
        "blocks", F.ceil(F.col("quota") / block_words)
    ).checkpoint(eager=True)
    whole, count, sources = held.agg(F.sum("quota"), F.sum("blocks"), F.max("number")).first()
    if not whole:
        return spark.createDataFrame([], "slot long, number long, block long")
    width = -(-whole // CELLS)
    # The bits of the slot's number in reverse order, read as a fraction: van der Corput points.
    bits = F.reverse(F.lpad(F.bin("id"), 48, "0"))
    point = F.floor(F.conv(bits, 2, 10).cast("double") / float(2**48) * F.lit(float(whole))).cast("long")
    drawn = spark.range(count).select(F.col("id").alias("slot"), F.least(point, F.lit(whole - 1)).alias("point"))
    ranges = held.select(
        "number",
        "low",
        (F.col("low") + F.col("quota")).alias("high"),
        F.explode(F.expr(f"sequence(low div {width}, (low + quota - 1) div {width})")).alias("cell"),
    )
    placed = (
        drawn.withColumn("cell", F.expr(f"point div {width}"))
        .join(ranges, "cell")
        .filter("point >= low and point < high")
        .select("slot", "number")
        .checkpoint(eager=True)
    )
    stretch = F.expr(f"slot div {-(-count // stretches_for(count))}")
    ranked = running_totals(placed, ["number"], stretch, ["slot"], F.lit(1), "block")
    # A source that the points gave too few slots gets the rest after the last slot.
    got = placed.groupBy("number").agg(F.count("*").alias("got"))
    late = (
        held.join(got, "number", "left")
        .withColumn("got", F.coalesce("got", F.lit(0)))
        .filter("got < blocks")
        .select("number", F.explode(F.expr("sequence(got, blocks - 1)")).alias("block"))
        .select((F.lit(count) + F.col("number") + F.col("block") * (sources + 1)).alias("slot"), "number", "block")
    )
    wanted = ranked.join(held.select("number", "blocks"), "number").filter("block < blocks")
    return wanted.select("slot", "number", "block").unionByName(late)


def source_sizes(documents: DataFrame, text: str = "text") -> DataFrame:
    """Per document id and source: size in words, checkpointed.  Rows that share both count as one document."""
    return (
        documents.select("doc_id", "source", word_count(F.col(text)).alias("size"))
        .groupBy("doc_id", "source")
        .agg(F.sum("size").alias("size"))
        .checkpoint(eager=True)
    )


def mix_sources(
    sizes: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 7
) -> DataFrame:
    """The mixture: which words of which document each slot reads.

    ``sizes`` comes from `source_sizes`, ``targets`` from `source_targets`.
    Columns: slot, doc_id, source, first_word (from 0), words, pass (0, then 1
    and on when a source starts again).  A source's words add up to its quota.
    Documents without words never appear; an empty table gives no rows; a null
    source or id is a value like any other.  Equal input and seed give equal
    rows.
    """
    rows = sizes.count()
    key = F.xxhash64(F.lit(seed), "doc_id")
    parts = stretches_for(rows)
    by_source = targets.select(
        F.col("source").alias("_source"), "number", F.col("size").alias("source_size"), "quota"
    )
    stream = (
        running_totals(
            sizes.filter("size > 0").withColumn("_key", key),
            ["source"], F.pmod("_key", F.lit(parts)), ["_key", "doc_id"], F.col("size"), "start",
        )
        .join(by_source, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("pass", F.explode(F.expr("sequence(0L, greatest(0L, (quota - 1) div source_size))")))
        .withColumn("low", F.col("start") + F.col("pass") * F.col("source_size"))
        .withColumn("high", F.least(F.col("low") + F.col("size"), F.col("quota")))
        .filter("low < high")
        .withColumn("block", F.explode(F.expr(f"sequence(low div {block_words}, (high - 1) div {block_words})")))
        .withColumn("from", F.greatest("low", F.col("block") * block_words))
        .withColumn("to", F.least("high", (F.col("block") + 1) * block_words))
    )
    return stream.join(_slots(targets, block_words), ["number", "block"]).select(
        "slot", "doc_id", "source", (F.col("from") - F.col("low")).alias("first_word"),
        (F.col("to") - F.col("from")).alias("words"), "pass",
    )


def sizes_by_source(sizes: DataFrame) -> DataFrame:
    """Words per source."""
    return sizes.groupBy("source").agg(F.sum("size").alias("size"))


def words_taken(documents: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, the words the mixture takes from it, and the first slot that reads it.

    The slot says when the document's turn comes in the mixture; it is null for a document that isn't read.
    """
    sizes = source_sizes(documents)
    targets = source_targets(sizes_by_source(sizes)).checkpoint(eager=True)
    taken = (
        mix_sources(sizes, targets)
        .groupBy(F.col("doc_id").alias("_doc"), F.col("source").alias("_from"))
        .agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    )
    per_source = targets.select(F.col("source").alias("_source"), F.col("size").alias("source_size"), "target")
    return (
        sizes.join(taken, F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_from")), "left")
        .join(per_source, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents that the mixture reads, each row as often as the mixture begins it, in the order of the schedule.

    Columns are unchanged.  Any stretch of the result has nearly the wanted mixture.
    """
    sizes = source_sizes(documents)
    targets = source_targets(sizes_by_source(sizes)).checkpoint(eager=True)
    begun = (
        mix_sources(sizes, targets)
        .filter("first_word = 0")
        .select(F.col("doc_id").alias("_doc"), F.col("source").alias("_from"), F.col("slot").alias("_slot"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_from"))
    return documents.join(begun, same).orderBy("_slot", "_doc").select(*[documents[c] for c in documents.columns])
