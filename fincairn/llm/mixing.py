"""Mix sources to target weights by repeating or leaving out whole documents.

A source that is to give r times its words takes every document r times: the whole part for certain, the rest
with a probability.  Rounding these probabilities one by one would miss the target by chance.  Here they are
rounded in pairs: of two documents, one gains as many words as the other loses, in a direction drawn so that no
probability changes on average, until one of them is taken or left for certain.  The other goes on to the next
pair.  The words taken therefore stay the same until one document of the source is left open.

Documents are dealt to groups of bounded size; the one left open in each group goes up a tree of such groups.
Long documents, of which a source cannot have many, are settled first, and shorter ones make up for what they miss.
So a source misses its target by less than one short document, if it has some.

Rows equal in id, source and size are one entry with a count, so many copies are no large group either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fincairn.functions.names import quote
from fincairn.operators.ordering import zip_with_index

SPACE = " \t\n\x0b\x0c\r"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Documents of more than one of these parts of their source's words are settled before all shorter ones.
PARTS = (10, 100, 1000)
#: Entries of a group, and copies written out at a time.
GROUP = 256
#: A table of sources with up to this many rows is sent to every task.
BROADCAST_SOURCES = 100_000


def word_count(text: str | Column) -> Column:
    """Number of runs of characters that are no ASCII white space; null counts as 0."""
    marks = F.translate(F.regexp_replace(text, r"[^\x20\x09-\x0D]++", "x"), SPACE, "")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from (source, source_size): all words, shared out again by weight.

    Sources in code point order, null last, take the weights in turn.  No target exceeds ``most`` times the
    source's size; what is cut off goes to the others by weight, until none is above.
    """
    placed = zip_with_index(sizes.withColumn("missing", F.col("source").isNull()), ["missing", "source"], "place").select(
        "source", "source_size", (F.lit(float(most)) * F.col("source_size")).alias("limit"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int")).alias("weight"),
    ).checkpoint()
    level, full = 0.0, -1  # words for each unit of weight, and the number of sources that stop below it
    while True:
        stops = F.col("limit") <= F.col("weight") * level
        now = placed.agg(
            F.count_if(stops).alias("full"), F.coalesce(F.sum("source_size"), F.lit(0)).alias("words"),
            F.coalesce(F.sum(F.when(stops, F.col("limit"))), F.lit(0.0)).alias("given"), F.sum(F.when(~stops, F.col("weight"))).alias("weight")).first()
        if now["full"] == full or not now["weight"]:
            return placed.select("source", "source_size", F.least("limit", F.col("weight") * level).alias("target"))
        level, full = max(level, (now["words"] - now["given"]) / now["weight"]), now["full"]


def _unit(*columns: Column | str) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def _settle(entries: Column) -> Column:
    """Round the probabilities of an array of entries in pairs: (open: the entry left, done: the others with 0 or 1)."""

    def meet(state: Column, new: Column) -> Column:
        old, done = state["open"], state["done"]
        a, p, b, q = old["words"], old["p"], new["words"], new["p"]
        gain, loss = F.least(a * (1 - p), b * q), F.least(a * p, b * (1 - q))
        up = new["lot"] * (gain + loss) < loss  # the old one gains words, else it loses some
        settled = F.when(up, a * (1 - p) <= b * q).otherwise(a * p <= b * (1 - q))
        moved = F.when(up, gain).otherwise(-loss)
        bounded = lambda x: F.greatest(F.least(x, F.lit(1.0)), F.lit(0.0))
        left = F.when(settled, new.withField("p", bounded(q - moved / b))).otherwise(old.withField("p", bounded(p + moved / a)))
        gone = F.struct(F.when(settled, old["entry"]).otherwise(new["entry"]).alias("entry"), (settled == up).cast("long").alias("more"))
        return F.struct(left.alias("open"), F.array_append(done, gone).alias("done"))

    nobody = F.filter(F.transform(entries, lambda e: F.struct(e["entry"].alias("entry"), F.lit(0).cast("long").alias("more"))), lambda e: F.lit(False))
    return F.aggregate(F.slice(entries, 2, F.size(entries)), F.struct(entries[0].alias("open"), nobody.alias("done")), meet)


def _rounded(entries: DataFrame, most: int) -> DataFrame:
    """(entry, more): whether each entry takes one copy more than its whole ones, as 0 or 1.

    ``entries`` have the columns source, entry (a struct), words (of one copy), p (the probability) and count,
    about the number of the source's entries; ``most`` is the largest of these counts.
    """
    left, settled, level = entries, None, 0
    while True:
        most, level = -(-most // GROUP), level + 1
        wide = F.greatest(F.ceil(F.col("count") / float(GROUP**level)), F.lit(1))
        # The long ones meet first, so that the one left open at the end tends to be short.
        member = F.struct((-F.col("words")).alias("order"), _unit(F.lit(level), "entry").alias("lot"), "words", "p", "entry", "count")
        found = left.groupBy("source", F.pmod(F.xxhash64(F.lit(-level), "entry"), wide).alias("group")).agg(
            F.array_sort(F.collect_list(member)).alias("members")).select("source", _settle(F.col("members")).alias("found")).checkpoint()
        done = found.select(F.inline("found.done"))
        settled = done if settled is None else settled.union(done)
        left = found.select("source", "found.open.*")
        if most <= 1:
            last = left.select("entry", (_unit(F.lit(0), "entry") < F.col("p")).cast("long").alias("more"))
            return settled.union(last)


def copy_counts(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES, text: str = "text",
    source: str = "source", id_column: str = "doc_id",
) -> DataFrame:
    """(id, source, size, source_size, target, times, copies) of each distinct id, source and size.

    ``times`` rows have them and take ``copies`` copies together.  Documents without words are not taken.
    The result depends on the rows alone, not on their order or partitions.
    """
    slim = docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    entries = slim.groupBy("id", "source", "size").agg(F.count("*").alias("times")).checkpoint()
    words = F.col("size") * F.col("times")
    targets = source_targets(entries.groupBy("source").agg(F.sum(words).alias("source_size")), weights, most).checkpoint()
    small = targets.count() <= BROADCAST_SOURCES

    def with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
        named = sources.withColumnRenamed("source", "its")
        return rows.join(F.broadcast(named) if small else named, F.col("source").eqNullSafe(F.col("its"))).drop("its")

    # Class 0 holds documents of more than a tenth of their source, and so on; the last holds all short ones.
    longest = F.lit(len(PARTS))
    for n, parts in reversed(list(enumerate(PARTS))):
        longest = F.when(F.col("size") * parts > F.col("source_size"), n).otherwise(longest)
    known = with_sources(entries, targets).withColumn("class", longest)
    classes = known.groupBy("source", "target", "class").agg(F.sum(words).alias("words"), F.count("*").alias("count")).checkpoint()
    most_short = classes.where(F.col("class") == len(PARTS)).agg(F.max("count")).first()[0] or 1

    settled = known.where("size = 0").drop("class").withColumn("copies", F.lit(0).cast("long"))
    given = None
    for n in range(len(PARTS) + 1):
        rest = classes.where(F.col("class") >= n).groupBy("source", "target").agg(
            F.sum("words").alias("rest"), F.max(F.when(F.col("class") == len(PARTS), F.col("count"))).alias("count"))
        if given is not None:
            taken = given.groupBy(F.col("source").alias("its")).agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
            rest = rest.join(taken, F.col("source").eqNullSafe(F.col("its")), "left").withColumn("target", F.col("target") - F.coalesce("taken", F.lit(0)))
        rate = F.greatest(F.least(F.col("target") / F.col("rest"), F.lit(float(most))), F.lit(0.0)).alias("rate")
        count = F.col("count") if n == len(PARTS) else F.lit(1).cast("long")
        rest = rest.where("rest > 0").select("source", rate, count.alias("count"))
        found = _dealt(with_sources(known.where((F.col("class") == n) & (F.col("size") > 0)).drop("class"), rest), most_short if n == len(PARTS) else 1)
        if n < len(PARTS):
            found = found.checkpoint()
            given = found if given is None else given.unionByName(found)
        settled = settled.unionByName(found)
    return settled


def _dealt(rows: DataFrame, most: int) -> DataFrame:
    """Every entry with its number of copies, which is ``rate`` for each of its rows on average."""
    wanted = F.col("times") * F.col("rate")
    entry = F.struct("id", "source", "size", "times", "source_size", "target", F.floor(wanted).alias("whole")).alias("entry")
    parts = rows.select("source", entry, F.col("size").cast("double").alias("words"), (wanted - F.floor(wanted)).alias("p"), "count")
    sure = parts.where("p = 0").select("entry", F.lit(0).cast("long").alias("more"))
    found = sure.union(_rounded(parts.where("p > 0"), most))
    return found.select("entry.*", (F.col("entry.whole") + F.col("more")).alias("copies")).drop("whole")


def mixture_report(docs: DataFrame, **settings) -> DataFrame:
    """Per row: id, ``size`` in words, its source's ``source_size`` and ``target``, and the words ``taken`` of it.

    Settings and rules are those of ``copy_counts``.  Rows that share id, source and size share their copies as
    evenly as whole copies allow.
    """
    id_column = settings.get("id_column", "doc_id")
    found = copy_counts(docs, **settings)
    step = 4096
    parts = found.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("times") - 1) / step))))
    rows = parts.withColumn("row", F.explode(F.sequence(F.col("part") * step, F.least(F.col("part") * step + step, "times") - 1)))
    return rows.select(F.col("id").alias(id_column), "size", "source_size", "target", (F.col("size") * _share(F.col("row"))).alias("taken"))


def _share(row: Column) -> Column:
    """The copies of one of several equal rows, numbered from 0."""
    return F.floor(F.col("copies") / F.col("times")) + (row < F.col("copies") % F.col("times")).cast("long")


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", id_column: str = "doc_id", **settings) -> DataFrame:
    """The mixture itself: every document as often as it is taken, all columns as they are."""
    found = copy_counts(docs, text=text, source=source, id_column=id_column, **settings).select("id", F.col("source").alias("from"), "size", "times", "copies")
    row = F.struct(*[F.col(quote(c)) for c in docs.columns])
    rows = docs.select(row.alias("row"), word_count(F.col(text)).alias("words"), F.col(id_column).alias("key"), F.col(source).alias("its"))
    same = F.col("id").eqNullSafe(F.col("key")) & F.col("from").eqNullSafe(F.col("its")) & (F.col("size") == F.col("words"))
    taken = rows.join(found.where("copies > 0"), same)
    equal = Window.partitionBy("id", "from", "size").orderBy(F.xxhash64("row"))
    several = taken.where("times > 1").withColumn("share", _share(F.row_number().over(equal) - 1))
    copies = taken.where("times = 1").withColumn("share", F.col("copies")).unionByName(several)
    return copies.select("row", F.explode(F.array_repeat(F.lit(1), F.col("share").cast("int")))).select("row.*")
