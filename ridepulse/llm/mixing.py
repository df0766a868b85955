"""Mix sources to target weights by hash thresholds.

Every document has a fixed hash. A source contributes the documents whose hash lies below a
threshold, chosen so that their words add up to the source's target; a target beyond the whole
source takes every document once and repeats those below the threshold. A larger target keeps
all that a smaller one took, and a rerun takes the same documents.

The threshold comes from histograms, not from sorting: words are summed by source and the first
12 bits of the hash, and only the one bucket that the target falls into is split again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.operators.broadcast import broadcast_if_small
from ridepulse.session import cut_lineage

DIGITS, BITS = 4, 12  # four steps of 12 bits; the hash has 48


def word_count(text: Column | str) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    The targets add up to ``share`` times all sizes, in proportion to the weights. None exceeds
    ``max_epochs`` times its source; what a source can't give is shared again by weight.
    """
    # Sources fill up in order of limit by weight. Where the next one no longer fills up, the
    # words left over the weights left are what each unit of weight gets.
    by_limit = Window.orderBy(F.col("_limit") / F.col("weight"), "source")
    filled = (sources.withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("_used", F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("_weights", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("_all", F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share)))
              .withColumn("_unit", (F.col("_all") - F.col("_used")) / F.col("_weights")))
    open_unit = F.max(F.when(F.col("_limit") / F.col("weight") > F.col("_unit"), F.col("_unit"))).over(Window.partitionBy())
    return (filled.withColumn("target", F.coalesce(F.least("_limit", F.col("weight") * open_unit), "_limit"))
            .select("source", "weight", "source_size", "target"))


def _boundaries(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``copies`` of every document, and the ``threshold`` below which one more is taken."""
    edge = targets.select(
        "source", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).alias("copies"),
        (F.col("target") % F.greatest("source_size", F.lit(1))).alias("left"), F.lit(0).cast("long").alias("threshold"))
    for digit in range(DIGITS):
        rest = BITS * (DIGITS - 1 - digit)
        inside = (sizes.alias("s").join(broadcast_if_small(edge).alias("e"), F.expr("s.source <=> e.source"))
                  .where(F.shiftright("s.hash", rest + BITS) == F.shiftright("e.threshold", rest + BITS)) if digit else
                  sizes.alias("s").join(broadcast_if_small(edge).alias("e"), F.expr("s.source <=> e.source")))
        buckets = (inside.groupBy("s.source", F.shiftright("s.hash", rest).alias("bucket"))
                   .agg(F.sum("s.size").alias("words"), F.first("e.copies").alias("copies"), F.first("e.left").alias("left")))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        # The last bucket that begins within the budget holds the boundary.
        edge = cut_lineage(buckets.withColumn("before", before).where("before <= left").groupBy("source")
                           .agg(F.max_by(F.struct("bucket", "before", "words", "copies", "left"), "bucket").alias("b"))
                           .select("source", "b.copies", (F.col("b.left") - F.col("b.before")).alias("left"),
                                   F.shiftleft("b.bucket", rest).alias("threshold"), "b.words"))
    # One document is left at the boundary: take it if that comes closer to the target.
    return edge.select("source", "copies", (F.col("threshold") + (F.col("words") < 2 * F.col("left")).cast("long")).alias("threshold"))


def _sizes(docs: DataFrame) -> DataFrame:
    return cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size"), document_hash().alias("hash")))


def document_hash(doc_id: str = "doc_id") -> Column:
    """The fixed 48-bit hash of a document that thresholds are compared with."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - BITS * DIGITS)


def _plan(sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Per source: ``source_size``, ``target``, ``copies`` of every document, and the ``threshold`` for one more."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = (sources.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"))
                .where("w.weight > 0").select("s.source", "s.source_size", F.col("w.weight").cast("double").alias("weight")))
    targets = cut_lineage(source_targets(weighted, share, max_epochs))
    return broadcast_if_small(
        targets.alias("t").join(_boundaries(sizes, targets).alias("b"), F.expr("t.source <=> b.source"))
        .select(F.col("t.source").alias("from_source"), "t.source_size", "t.target", "b.copies", "b.threshold"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 1.0) -> DataFrame:
    """One row per row of ``docs`` (doc_id, source, text): how often the mix takes it.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words wanted from its
    source), ``copies`` and ``taken`` (size times copies). ``weights`` has a row (source, weight)
    for each source, null being a source of its own; a source without a weight above zero gives
    nothing. Whole documents are taken, so a source may miss its target by half its boundary
    document. Rows that repeat a doc_id are taken together. Empty texts have size 0 and are taken
    like others. Other columns of ``docs`` are ignored.
    """
    sizes = _sizes(docs)
    mixed = sizes.join(_plan(sizes, weights, share, max_epochs), F.expr("source <=> from_source"), "left")
    return (mixed.select("doc_id", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
                         F.coalesce(F.expr("copies + CAST(hash < threshold AS LONG)"), F.lit(0)).alias("copies"))
            .withColumn("taken", F.col("size") * F.col("copies")))


def take_mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, max_epochs: float = 1.0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as ``mix_sources`` says, with the same columns.

    Only the thresholds, one row per source, are joined to the texts.
    """
    plan = _plan(_sizes(docs), weights, share, max_epochs).select("from_source", "copies", "threshold").alias("plan")
    times = F.coalesce(F.col("plan.copies") + (document_hash("d.doc_id") < F.col("plan.threshold")).cast("long"), F.lit(0))
    return (docs.alias("d").join(plan, F.expr("d.source <=> plan.from_source"))
            .select(F.struct("d.*").alias("row"), times.alias("times")).where("times > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))).select("row.*"))
