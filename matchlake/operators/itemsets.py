"""Exact frequent itemset mining with a level-wise Apriori search (Agrawal and Srikant, 1994).

MLlib's FP-growth cannot limit the itemset size, so a few identical, very large baskets would make it
enumerate all of their subsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_set,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    try_divide,
)

from matchlake.operators.merge import union_all
from matchlake.session import repartition_if_needed
from matchlake.sources.scratch import release_materialized, materialize


def find_frequent_itemsets(
    baskets: DataFrame, inverse_min_support: int, max_size: int
) -> DataFrame:
    """Return the itemsets of up to ``max_size`` ``members`` with support of at least ``1 / inverse_min_support``.

    ``baskets`` has one column, an array of distinct ids. Identical baskets are deduplicated and counted
    first. A candidate is a frequent prefix, referenced by its id, extended with one larger item from the
    same basket. Counts are aggregated map-side, so the shuffle size does not depend on the number of
    baskets. Each level materializes its projected baskets, pruning items that are not the last item of
    any frequent itemset at that level.
    """
    sorted_items = sort_array(baskets.columns[0]).alias("rest")
    distinct_baskets = materialize(
        baskets.groupBy(sorted_items).agg(count("*").alias("copies"))
    )
    basket_count = distinct_baskets.agg(F.sum("copies")).first()[0] or 0

    itemsets = baskets.sparkSession.range(1).selectExpr(
        "id AS number", "array() AS members"
    )
    projected = repartition_if_needed(distinct_baskets, "rest").withColumn(
        "prefix", lit(0).cast("bigint")
    )
    levels = []
    while True:
        candidates = projected.select("*", posexplode("rest").alias("index", "item"))
        itemsets = materialize(
            candidates.groupBy("prefix", "item")
            .agg(F.sum("copies").alias("baskets"))
            .filter(col("baskets") * inverse_min_support >= basket_count)
            .join(itemsets.selectExpr("number AS prefix", "members"), "prefix")
            .withColumn("members", concat("members", array("item")))
            .withColumn("number", monotonically_increasing_id())
        )
        levels.append(itemsets)
        if len(levels) == max_size or itemsets.isEmpty():
            break
        suffix = F.slice("rest", col("index") + 2, size("rest"))
        pruned_suffix = array_intersect(
            suffix, itemsets.agg(collect_set("item")).scalar()
        )
        extended = candidates.join(itemsets, ["prefix", "item"]).select(
            pruned_suffix.alias("rest"), "copies", "number"
        )
        previous_projected = projected
        projected = materialize(
            extended.filter(size("rest") > 0).withColumnRenamed("number", "prefix")
        )
        release_materialized(previous_projected)
    return union_all(levels).select(
        "members", "baskets", try_divide("baskets", lit(basket_count)).alias("support")
    )
