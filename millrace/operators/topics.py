"""Groups papers into topics by the terms of their summaries (spherical k-means).

A paper is a vector of its terms, each weighted by how often the paper and how few
others have it, of length 1. Centres are tables of terms like the papers, so neither
the vocabulary nor the corpus has to fit into one process. Papers are dealt out once and
stay where they are: rounds send the centres' common terms to them, and only what
papers have of rare terms goes to the centres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.ranking import top_k_per_group

#: Cosines this close count as equal; the lower topic wins.
TIE = 1e-9
#: Weights of common terms, over all topics, that every task holds.
COMMON_WEIGHTS = 1 << 21


def unit_vectors(tf: DataFrame) -> DataFrame:
    """``id, term, weight`` from ``id, term, tf``: tf x ln(papers / papers with the term),
    scaled to length 1. Papers whose terms are all in every paper are left out."""
    total = tf.agg(F.count_distinct("id").alias("total"))
    usual = tf.groupBy("term").agg(F.count("*").alias("holding")).crossJoin(F.broadcast(total))
    weighted = tf.join(usual.where("holding < total"), "term").select(
        "id", "term", (F.col("tf") * F.log(F.col("total") / F.col("holding"))).alias("weight"))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("id")))
    return weighted.withColumn("weight", F.col("weight") / length)


def dealt_by_paper(vectors: DataFrame) -> DataFrame:
    """``vectors`` with all rows of a paper in one partition, which later joins make use of."""
    conf, adaptive = vectors.sparkSession.conf, "spark.sql.adaptive.enabled"
    packed = (vectors.repartition(int(conf.get("spark.sql.shuffle.partitions")), "id").groupBy("id")
              .agg(F.collect_list(F.struct("term", "weight")).alias("held"))
              .select("id", F.col("held.term").alias("term"), F.col("held.weight").alias("weight")))
    before = conf.get(adaptive)
    conf.set(adaptive, "false")       # a checkpoint of an adaptive plan forgets how its rows are dealt out
    try:
        packed = packed.checkpoint()
    finally:
        conf.set(adaptive, before)
    return packed.select("id", F.inline(F.arrays_zip("term", "weight")))


def centres_of(vectors: DataFrame, members: DataFrame) -> DataFrame:
    """``topic, term, weight``: each topic's summed vectors, scaled to length 1."""
    # Few tasks, so that each adds up most of a term before it sends anything.
    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    sums = (vectors.join(members.select("id", "topic"), "id").coalesce(tasks)
            .groupBy("topic", "term").agg(F.sum("weight").alias("weight")))
    lengths = sums.groupBy("topic").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return sums.join(F.broadcast(lengths), "topic").select(         # a row for each topic
        "topic", "term", (F.col("weight") / F.col("length")).alias("weight"))


def nearest_topics(vectors: DataFrame, centres: DataFrame, topics: int, common: DataFrame,
                   others: bool = True) -> DataFrame:
    """``id, topic, cosine``: the topic whose centre is nearest to each paper.

    ``common`` has the terms (a bounded number) whose weights go to every task; ``others``
    tells whether there are more.
    """
    names = [str(topic) for topic in range(topics)]
    by_term = (centres.join(F.broadcast(common), "term").groupBy("term")
               .pivot("topic", list(range(topics))).sum("weight"))
    parts = [F.coalesce(F.sum(F.col("weight") * F.col(name)), F.lit(0.0)) for name in names]
    scored = vectors.join(F.broadcast(by_term), "term", "left").groupBy("id").agg(F.array(*parts).alias("cosines"))
    if others:
        rare, theirs = (df.join(F.broadcast(common), "term", "left_anti") for df in (vectors, centres))
        width = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        products = rare.join(theirs.withColumnRenamed("weight", "other"), "term").select(
            "id", "topic", (F.col("weight") * F.col("other")).alias("part")).repartition(width, "id")
        parts = [F.coalesce(F.sum(F.when(F.col("topic") == int(name), F.col("part"))), F.lit(0.0)) for name in names]
        scored = scored.join(products.groupBy("id").agg(F.array(*parts).alias("more")), "id", "left").select(
            "id", F.when(F.col("more").isNull(), F.col("cosines")).otherwise(
                F.zip_with("cosines", "more", lambda one, two: one + two)).alias("cosines"))
    near = F.transform("cosines", lambda cosine: cosine >= F.array_max("cosines") - TIE)
    return (scored.withColumn("topic", (F.array_position(near, True) - 1).cast("int"))
            .select("id", "topic", F.get("cosines", F.col("topic")).alias("cosine")))


def find_topics(tf: DataFrame, path: str, k: int = 20, rounds: int = 20) -> tuple[DataFrame, DataFrame]:
    """The papers' topics (``id, topic, cosine``) and the topics' centres.

    The papers with the smallest MD5 digests of their ids are the first centres, so
    equal input gives equal topics. Ends when no paper changes its topic, or after
    ``rounds``. Each round is written below ``path`` and goes on from there.
    """
    if k < 1 or rounds < 1:
        raise ValueError("k and rounds must be at least 1")
    read = tf.sparkSession.read.parquet
    unit_vectors(tf).write.parquet(f"{path}/vectors")
    vectors = dealt_by_paper(read(f"{path}/vectors"))
    most = max(1, COMMON_WEIGHTS // k)
    (vectors.groupBy("term").agg(F.count("*").alias("holding")).orderBy(F.desc("holding"), "term").limit(most)
     .select("term").write.parquet(f"{path}/common"))
    common = read(f"{path}/common")
    others = common.count() == most
    first = vectors.select("id").distinct().orderBy(F.md5(F.col("id").cast("binary"))).limit(k)
    seeds = first.select("id", (F.row_number().over(Window.orderBy(F.md5(F.col("id").cast("binary")))) - 1)
                         .alias("topic"))       # k rows
    centres_of(vectors, seeds).write.parquet(f"{path}/centres-0")
    centres, members = read(f"{path}/centres-0"), None
    for number in range(1, rounds + 1):
        before = members
        nearest_topics(vectors, centres, k, common, others).write.parquet(f"{path}/members-{number}")
        members = read(f"{path}/members-{number}")
        if before is not None and members.join(before, ["id", "topic"], "left_anti").isEmpty():
            break       # the centres are those of these members already
        moved = centres_of(vectors, members)
        left = centres.join(F.broadcast(members.select("topic").distinct()), "topic", "left_anti")
        moved.unionByName(left).write.parquet(f"{path}/centres-{number}")
        centres = read(f"{path}/centres-{number}")
    return members, centres


def strongest_terms(centres: DataFrame, k: int = 10) -> DataFrame:
    """``topic, rank, term, weight``: the ``k`` terms of highest weight in each centre."""
    return top_k_per_group(centres, ["topic"], k, [F.desc("weight"), F.asc("term")]).select(
        "topic", "rank", "term", "weight")
