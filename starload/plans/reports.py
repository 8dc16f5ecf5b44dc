"""Reports on the corrected sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.jobs import fact_upsert_safe
from starload.session import materialize, new_run_dir
from starload.sources.tables import read_table

LEVELS = ["CHAIN", "AREA", "REGION", "DISTRICT"]
MEASURES = ["AMOUNT", "QUANTITY", "COST", "DISCOUNT"]
#: Lines of one transaction that one task pairs with the others at a time.
BASKET_SLICE = 1_000


def latest(feed: DataFrame) -> DataFrame:
    """The rows of a feed's last snapshot (the broadcast side is one row)."""
    return feed.join(F.broadcast(feed.agg(F.max("SNAP_DT").alias("SNAP_DT"))), "SNAP_DT", "left_semi").drop("SNAP_DT")


def hierarchy_totals(fact: DataFrame, districts: DataFrame, paths: DataFrame) -> DataFrame:
    """Sales per business day and node of the hierarchy, and per day in total.

    ``districts`` has (LOC_ID, DISTRICT_ID) and ``paths`` the ids of each
    district and of the nodes above it.  Lines are summed per day and location
    first, and a location meets each of its nodes once, so no line counts twice.
    """
    by_location = fact.groupBy("BUSINESS_DT", "LOC_ID").agg(
        F.count("*").alias("N_LINES"), *[F.sum(f"SALES_{m}").alias(m) for m in MEASURES]
    )

    def node(depth: int):
        ids = [F.col(c) if i < depth else F.lit(None).cast("bigint") for i, c in enumerate(LEVELS)]
        return F.struct(F.lit(LEVELS[depth - 1]).alias("LEVEL"), *[c.alias(n) for c, n in zip(ids, LEVELS)])

    nodes = (
        districts.join(paths.dropna(subset=LEVELS), districts["DISTRICT_ID"] == paths["DISTRICT"])
        .select("LOC_ID", F.explode(F.array(*[node(i + 1) for i in range(len(LEVELS))])).alias("node"))
        .distinct()
        .select("LOC_ID", "node.*")
    )
    everything = by_location.select(
        "*", F.lit("TOTAL").alias("LEVEL"), *[F.lit(None).cast("bigint").alias(n) for n in LEVELS]
    )
    return (
        everything.unionByName(by_location.join(nodes, "LOC_ID"))
        .groupBy("BUSINESS_DT", "LEVEL", *LEVELS)
        .agg(F.sum("N_LINES").alias("N_LINES"), *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES])
    )


def sales_by_hierarchy(spark, source_dir):
    """What was sold per business day in each chain, area, region and
    district, by the latest hierarchy, and in total?"""
    districts = latest(read_table(spark, source_dir, "v_district_loc")).select("LOC_ID", "DISTRICT_ID")
    paths = latest(read_table(spark, source_dir, "v_hier_district")).select(*LEVELS)
    return hierarchy_totals(fact_upsert_safe(spark, source_dir), districts, paths)


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of items that share a transaction, from distinct (TXN_ID, ITEM_ID).

    Transactions with each item and with both are counted; LIFT says how many
    times more often than by chance they meet.  A large transaction is cut into
    slices, each of which meets all of its lines in a task of its own.
    """
    sizes = lines.groupBy("TXN_ID").agg(F.ceil(F.count("*") / BASKET_SLICE).cast("int").alias("slices"))
    sliced = lines.join(sizes, "TXN_ID")
    left = sliced.select("TXN_ID", F.col("ITEM_ID").alias("ITEM_A"), F.pmod(F.xxhash64("ITEM_ID"), "slices").cast("int").alias("slice"))
    right = sliced.select("TXN_ID", F.col("ITEM_ID").alias("ITEM_B"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    both = left.join(right, ["TXN_ID", "slice"]).where("ITEM_A < ITEM_B").groupBy("ITEM_A", "ITEM_B").agg(F.count("*").alias("N_BOTH"))
    items = lines.groupBy("ITEM_ID").agg(F.count("*").alias("n"))
    everything = sizes.count()
    return (
        both.join(items.toDF("ITEM_A", "N_A"), "ITEM_A")
        .join(items.toDF("ITEM_B", "N_B"), "ITEM_B")
        .withColumn("LIFT", F.col("N_BOTH").cast("double") * everything / (F.col("N_A").cast("double") * F.col("N_B")))
        .select("ITEM_A", "ITEM_B", "N_BOTH", "N_A", "N_B", "LIFT")
    )


def item_affinity(spark, source_dir):
    """Which items are bought together, and how much more often than chance?
    Returns and lines without a quantity are no purchases."""
    lines = fact_upsert_safe(spark, source_dir).where("SALES_QUANTITY > 0").select("TXN_ID", "ITEM_ID")
    return bought_together(materialize(lines, new_run_dir(spark, "baskets")))
