"""Groups of similar items from the bands of their sketches, without all pairs of a large bucket."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.session import discard, stored

#: Buckets of up to this many members propose all their pairs.
BUCKET = 32
#: Members of larger ones that stay apart meet again where one of this many following bands is equal too.
NEXT = 4


def few_bits_differ(x: Column, y: Column) -> Column:
    """Whether the one-bit sketches x and y can be those of sets with a similarity of 0.8 or more.

    A sketch holds ``filled`` and ``bits``, arrays of numbers: which bins hold an item, and the
    last bit of each bin's least hash. Of the bins that both fill, similar sets disagree in
    a tenth at most on average. The limit is passed by them once in a million times.
    """
    both = F.zip_with(x["filled"], y["filled"], lambda a, b: a.bitwiseAND(b))
    other = F.zip_with(x["bits"], y["bits"], lambda a, b: a.bitwiseXOR(b))
    count = lambda masks: F.aggregate(masks, F.lit(0), lambda total, mask: total + F.bit_count(mask))
    return count(F.zip_with(both, other, lambda a, b: a.bitwiseAND(b))) <= 7 + 0.21 * count(both)


def similar_groups(
    classes: DataFrame,
    similar: Callable[[DataFrame], DataFrame],
    alike: Callable[[Column, Column], Column] = lambda x, y: F.lit(True),
) -> DataFrame:
    """Each linked class as ``node`` with its group's ``root``.

    ``classes``: ``key`` and ``bands``, an array of hashes that differ between bands, and
    perhaps a small ``sketch``.
    ``similar``: takes pairs (a, b) of keys and returns those that are links.
    ``alike``: a quick test of two sketches that links pass. Pairs that fail it are never
    written, so their number follows that of similar items and not the size of the buckets.

    A large bucket whose members then form one group is done. In the others, up to
    ``BUCKET`` members outside the main group are compared with every member, since the
    one they are similar to may be none of the centres. Where more are outside, the
    bucket is split by a further band, until no bucket is left. A member that has no
    further band is compared with all members of other groups.
    """
    if "sketch" not in classes.columns:
        classes = classes.withColumn("sketch", F.lit(0))
    each = classes.select("key", F.posexplode("bands").alias("at", "band"))
    counts = each.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    shared = stored(each.join(counts, "band"), "shared-bands")
    members = shared.join(classes.select("key", F.size("bands").alias("size"), "sketch"), "key")
    members = members.withColumns({"root": F.col("key"), "outside": F.lit(True), "reach": F.lit(0)})
    met, large = _meet(members, alike)
    discard(shared)
    links = stored(similar(met), "links", instead_of=met)
    roots = components(links)
    while not large.isEmpty():
        few, many, used = _unsettled(large, roots, alike)
        pairs, rest = _meet(_split(many, classes), alike)
        both = stored(few.union(pairs).distinct(), "pairs", instead_of=pairs)
        discard(large, links, *used)
        large, links = rest, stored(similar(both), "links", instead_of=both)
        if not links.isEmpty():
            before = roots
            roots = components(roots.toDF("a", "b").union(links))
            discard(before)
    discard(large, links)
    return roots


def _unsettled(large: DataFrame, roots: DataFrame, alike: Callable) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """What is left to compare in large buckets of several groups.

    Pairs of the members outside the main group with those of other groups, where they
    are few, pairs of members without a further band with all other groups, the members of the buckets where they are many, and the stored tables behind both.
    """
    known = large.drop("root", "outside").join(roots.withColumnRenamed("node", "key"), "key", "left")
    members = stored(known.withColumn("root", F.coalesce("root", "key")), "bucket-groups")
    sizes = members.groupBy("band", "root").agg(F.count("*").alias("n"))
    main = sizes.groupBy("band").agg(F.max_by("root", "n").alias("main"), (F.sum("n") - F.max("n")).alias("others"))
    main = stored(main.filter("others > 0"), "main-groups")
    outside = members.join(main, "band").filter(f"(others <= {BUCKET} AND root != main) OR reach + 1 >= size")
    own = outside.select("band", F.col("key").alias("x"), F.col("root").alias("own"), F.col("sketch").alias("own_sketch"))
    outside = stored(own, "outside-main-groups")
    met = members.join(outside, "band").filter(F.expr("root != own") & alike(F.col("sketch"), F.col("own_sketch")))
    few = met.select(F.least("x", "key").alias("a"), F.greatest("x", "key").alias("b"))
    many = members.join(main.filter(f"others > {BUCKET}"), "band")
    many = many.withColumn("outside", F.col("root") != F.col("main")).drop("main", "others")
    return few, many, [members, main, outside]


def _split(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members by their bucket and one of the ``NEXT`` bands after its last, once around at most."""
    size = F.col("size")
    steps = F.sequence(F.lit(1), F.least(F.lit(NEXT), size - 1 - F.col("reach")))
    each = members.join(classes.select("key", "bands"), "key").filter(F.col("reach") + 1 < size)
    each = each.select("*", F.explode(steps).alias("step"))
    at = F.pmod(F.col("at") + F.col("step"), size)
    band = F.xxhash64("band", F.get("bands", at))
    return each.select("key", "size", "sketch", at.alias("at"), band.alias("band"), "root", "outside", (F.col("reach") + F.col("step")).alias("reach"))


def _meet(members: DataFrame, alike: Callable) -> tuple[DataFrame, DataFrame]:
    """Pairs of members of different groups that share a bucket, and the members of large buckets.

    In a large one every member meets the centre: the member in most large buckets, which
    is nearest to what they have in common. Main groups have had theirs before. Both
    results are stored tables.
    """
    buckets = members.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("x"), F.max("root").alias("y"))
    buckets = stored(buckets.filter("x != y").select("band", "n"), "buckets")
    shared = stored(members.join(buckets, "band"), "bucket-members")
    large = stored(shared.filter(f"n > {BUCKET}").drop("n"), "large-buckets")
    times = stored(large.groupBy("key").agg(F.count("*").alias("times")), "bucket-counts")
    order = F.struct("outside", "times", F.xxhash64("key"))
    centres = large.join(times, "key").groupBy("band").agg(F.max_by(F.struct("key", "root", "sketch"), order).alias("centre"))
    centres = stored(centres, "centres", instead_of=times)
    spokes = large.join(centres, "band").filter(
        F.expr("root != centre.root") & alike(F.col("sketch"), F.col("centre.sketch"))
    )
    spokes = spokes.select(F.least("centre.key", "key").alias("a"), F.greatest("centre.key", "key").alias("b"))
    pairs = stored(_all_pairs(shared.filter(f"n <= {BUCKET}"), alike).union(spokes).distinct(), "pairs")
    discard(buckets, shared, centres)
    return pairs, large


def _all_pairs(members: DataFrame, alike: Callable) -> DataFrame:
    """All pairs of different groups within buckets of a bounded size, without those that are not alike."""
    listed = members.groupBy("band").agg(F.sort_array(F.collect_list(F.struct("key", "root", "sketch"))).alias("all"))
    ahead = listed.select("all", F.posexplode("all").alias("at", "one"))
    linked = lambda x: (x["root"] != F.col("one.root")) & alike(x["sketch"], F.col("one.sketch"))
    others = F.filter(F.slice("all", F.col("at") + 2, F.size("all")), linked)
    return ahead.select("one", F.explode(others).alias("other")).select(
        F.col("one.key").alias("a"), F.col("other.key").alias("b")
    )
