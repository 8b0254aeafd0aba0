"""Mixing sources to target weights by entropy balancing.

Of all mixes that take the wanted number of words from every source, entropy
balancing picks the one whose words are distributed most like the corpus. Its
convex dual has one multiplier per source; a document's rate is the
exponential of its source's multiplier. Rates are then rounded into whole
copies of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: float = 3.0) -> DataFrame:
    """Share all words among the sources by weight, at most ``cap`` times their own.

    ``sources`` has ``source`` and ``source_size``. Weights repeat in the
    order of the source names by code point, NULL last. What a capped source
    can't take is shared among the others by weight until none is above its
    cap: every source gets the smaller of its cap and ``level * weight``.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_fill = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    choice = F.array(*[F.lit(float(w)) for w in weights])
    levels = (
        sources
        .withColumn("weight", F.element_at(choice, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", cap * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onwards)))
    return levels.select(
        "source", "source_size",
        F.least("most", F.max("level").over(everywhere) * F.col("weight")).alias("target"))


def balanced_rates(targets: DataFrame, steps: int = 64) -> DataFrame:
    """Solve the dual by Newton steps; adds ``rate`` to ``targets``.

    A document belongs to one source and enters the dual only through its
    source's words, so the Hessian is diagonal: every source takes its own
    steps, wherever its row lies. The dual is convex; steps come down to the
    solution by about 1 each, then double the right digits, and stay there.
    64 steps reach every rate above ``exp(-50)``.
    """
    multiplier = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0),
        lambda m, _: m + F.col("target") / (F.col("source_size") * F.exp(m)) - 1)
    return targets.withColumn("rate", F.when(F.col("target") > 0, F.round(F.exp(multiplier), 9)).otherwise(0.0))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), cap: int = 3, bucket_docs: int = 2000) -> DataFrame:
    """Copies to take of every document so that sources reach their targets.

    Returns one row per input row: ``id_col``, ``size`` (words; NULL text has
    none), ``source_size``, ``target`` and ``copies`` (0 to ``cap``). NULL is a
    source of its own. Rates are rounded so that each source misses its target
    by at most half of one document: documents stand in the fixed order of a
    hash of their id, and those before a cut-off get the extra copy. The
    cut-off comes from sums of buckets of about ``bucket_docs`` documents, and
    only the bucket that holds it is put in order. Documents that repeat an id
    are treated alike. Reruns give the same mix.
    """
    sizes = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(id_col).alias("draw"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    rates = balanced_rates(capped_targets(sources.drop("docs"), weights, cap))
    extra = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    plan = stored(
        rates.alias("r").join(sources.select(F.col("source").alias("name"), "docs"), F.col("source").eqNullSafe(F.col("name")))
        .select("source", "source_size", "target", "rate", extra.alias("extra"),
                F.ceil(F.col("docs") / bucket_docs).alias("buckets")), "mix-plan")

    def with_plan(df: DataFrame, table: DataFrame) -> DataFrame:
        named = table.withColumnRenamed("source", "name")
        return df.join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    # Buckets cut the range of the hash evenly; 2 ** 63 is half of that range.
    bucket = F.floor((F.col("draw") / F.lit(2.0 ** 64) + 0.5) * F.col("buckets"))
    placed = with_plan(sizes, plan).withColumn("bucket", bucket)
    so_far = Window.partitionBy("source").orderBy("bucket")
    cut_bucket = (
        placed.groupBy("source", "bucket", "extra").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .where("before <= extra").groupBy("source").agg(F.max_by(F.struct("bucket", "before"), "bucket").alias("cut")))
    in_bucket = Window.partitionBy("source").orderBy("draw")
    cut = (
        with_plan(placed, cut_bucket).where("bucket = cut.bucket")
        .withColumn("upto", F.col("cut.before") + F.sum("size").over(in_bucket))
        .groupBy("source", "cut").agg(
            F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("extra"), F.col("draw"))).alias("last_draw"))
        .select("source", F.col("cut.bucket").alias("cut_bucket"), "last_draw"))
    more = (F.col("bucket") < F.col("cut_bucket")) | (
        (F.col("bucket") == F.col("cut_bucket")) & F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)))
    copies = F.least(F.floor("rate") + F.when(more & (F.col("extra") > 0), 1).otherwise(0), F.lit(cap))
    return with_plan(placed, stored(cut, "mix-cut")).select(
        F.col("id").alias(id_col), "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns."""
    taken = mix_sources(docs, id_col, **options).where("copies > 0").select(F.col(id_col).alias("_taken_id"), "copies").dropDuplicates(["_taken_id"])
    return (docs.join(taken.withColumnRenamed("copies", "_copies"), F.col(id_col).eqNullSafe(F.col("_taken_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
