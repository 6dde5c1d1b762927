"""Mixes sources to target weights that change over the training.

Each source has a schedule: its weight at points of the training's time, from 0
to 1, and straight lines between them.  The area under a schedule is the
source's share of all words, up to a most number of repeats; the area up to a
time is the part of them that training has taken by then.  A source's documents
follow each other in a random order, over again if it needs more than it has.
A document is due when the words before it are used up: its place in the source
goes back through the schedule's area to a time.  All documents sorted by that
time are the training order.

Everything runs as built-in Spark functions.  A source may hold most documents:
its order is cut into parts, about as many as a part has documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailroll.llm.shared_files import stored

#: Words are runs without white space.
_WORD = r"[^\x20\x09-\x0D]+"


def add_segments(schedules: DataFrame) -> DataFrame:
    """``source, weight, segments`` for ``schedules(source, points)``, ``points`` being an array of ``(time, weight)``.

    Times must rise from 0 to 1; two points at one time make a jump.
    ``weight`` is the area under the schedule; a segment also holds the area
    before it.
    """
    segment = lambda i: F.struct(
        F.get("points", i)["time"].alias("start"), (F.get("points", i + 1)["time"] - F.get("points", i)["time"]).alias("length"),
        F.get("points", i)["weight"].alias("weight"), (F.get("points", i + 1)["weight"] - F.get("points", i)["weight"]).alias("rise"),
    )
    pairs = F.filter(F.transform(F.sequence(F.lit(0), F.size("points") - 2), segment), lambda x: x["length"] > 0)
    area = lambda segments: F.aggregate(segments, F.lit(0.0), lambda total, x: total + x["length"] * (x["weight"] + x["rise"] / 2))
    before = lambda x, i: x.withField("before", area(F.slice("pairs", F.lit(1), i)))
    return schedules.withColumn("pairs", pairs).select("source", area("pairs").alias("weight"), F.transform("pairs", before).alias("segments"))


def _time(area: Column) -> Column:
    """When the schedule in ``segments`` has reached an area: the inverse of its integral."""
    segment = F.element_at(F.filter("segments", lambda x: x["before"] <= area), -1)
    rest = area - segment["before"]
    # This form of the quadratic formula also holds for a level line.
    root = F.sqrt(F.greatest(F.lit(0.0), segment["weight"] ** 2 + 2 * segment["rise"] / segment["length"] * rest))
    end = segment["start"] + segment["length"]
    return F.when(rest <= 0, segment["start"]).otherwise(F.least(end, segment["start"] + F.try_divide(2 * rest, segment["weight"] + root)))


def add_targets(sources: DataFrame, *, share: float, max_repeats: float) -> DataFrame:
    """``sources(source, source_size, weight, ...)`` with ``target``: words by weight, ``share`` times all words together.

    A target stops at ``max_repeats`` times its source's words, and the others
    share what is left by weight, until none is above.
    """
    # In this order sources reach their limits, as the words for one unit of weight rise.
    limit, row = F.col("source_size") * F.lit(float(max_repeats)), Window.orderBy("full", "source")
    before, on = row.rowsBetween(Window.unboundedPreceding, -1), row.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.lit(share * (sources.agg(F.sum("source_size")).first()[0] or 0))
    weighed = sources.where("weight > 0").withColumn("full", limit / F.col("weight"))
    levels = weighed.select("full", ((total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(on)).alias("level"))
    level = levels.where("level <= full").agg(F.max("level")).first()[0]
    wanted = limit if level is None else F.least(limit, F.lit(level) * F.col("weight"))
    return sources.withColumn("target", F.when(F.col("weight") > 0, wanted).otherwise(0.0))


def mix_sources(docs: DataFrame, schedules: DataFrame, *, share: float, max_repeats: float, keep: tuple[str, ...] = ()) -> DataFrame:
    """The training order of ``docs(doc_id, text, source)``, a row for each use of a document, sorted by ``time``.

    Columns: ``doc_id``, those in ``keep`` (such as the text), ``source``,
    ``size`` in words, ``source_size``, ``target``, ``uses`` of the document in
    all, the number of this ``use``, and its ``time`` from 0 to 1.  Documents
    are used whole, so a source misses its target by at most half a document.
    Documents that aren't used come last, once, without ``use`` and ``time``:
    those beyond their source's target, those without words (null text
    included), and those of sources that ``schedules(source, points)`` lacks or
    gives no weight.  A null source is a source of its own.  The order depends
    on ids and texts only; rows that repeat with both are used by themselves.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Sizes are stored, so that the texts are read once.
    sized = stored(docs.select("doc_id", *keep, "source", F.regexp_count(text, F.lit(_WORD)).cast("long").alias("size"), F.xxhash64("doc_id", text).alias("draw")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).alias("sizes")
    weighed = sizes.join(add_segments(schedules).alias("own"), F.expr("sizes.source <=> own.source"), "left")
    weighed = weighed.select("sizes.source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"), "segments")
    numbered = add_targets(stored(weighed), share=share, max_repeats=max_repeats).withColumn("number", F.row_number().over(Window.orderBy("source")))
    sources = stored(numbered)

    # Words before each document in its source: in the parts before its own, and in its own part.
    bits = max(1, sized.count().bit_length() // 2)
    numbers = sources.select(F.col("source").alias("name"), "number")
    drawn = sized.join(numbers, F.expr("source <=> name")).drop("name").withColumn("part", F.shiftrightunsigned("draw", 64 - bits))
    before = lambda size, window: F.coalesce(F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = stored(
        drawn.groupBy("number", "part").agg(F.sum("size").alias("words"))
        .select("number", "part", before("words", Window.partitionBy("number").orderBy("part")).alias("base"))
    )
    inside = before("size", Window.partitionBy("number", "part").orderBy("draw", "doc_id"))
    placed = drawn.withColumn("inside", inside).join(parts, ["number", "part"]).join(sources.drop("source"), "number")
    start = F.col("base") + F.col("inside")
    # The n-th use takes place if the target reaches the middle of the document then.
    uses = F.floor((F.col("target") - start - F.col("size") / 2) / F.col("source_size")) + 1
    used = placed.withColumn("start", start).withColumn("uses", F.when(F.col("size") > 0, F.greatest(F.lit(0), uses)).otherwise(0).cast("int"))
    each = used.withColumn("use", F.explode_outer(F.when(F.col("uses") > 0, F.sequence(F.lit(1), F.col("uses")))))
    area = ((F.col("use") - 1) * F.col("source_size") + F.col("start")) / F.col("target") * F.col("weight")
    timed = each.withColumn("time", F.when(F.col("use").isNotNull(), _time(area)))
    ordered = timed.orderBy(F.asc_nulls_last("time"), "draw", "doc_id", "use")
    return ordered.select("doc_id", *keep, "source", "size", "source_size", "target", "uses", "use", "time")
