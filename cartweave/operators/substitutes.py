"""Find substitutes for unsellable bundle members so that their bundles can be repaired.

To avoid comparing a member with every product in its categories, each category's sellable products
are ranked by ascending and by descending price (the ``rung`` column). In each direction, the search
starts at the member's own price and picks the first product not already in the bundle, so the work
reduces to sorting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.catalog import effective_price, is_sellable
from cartweave.functions.logic import null_as_false
from cartweave.functions.money import TOTAL_TYPE
from cartweave.operators.entities import (
    PRODUCT_ID_COL,
    get_active_members,
    select_config_columns,
)
from cartweave.operators.relational.changes import union_with_label
from cartweave.operators.relational.joins import skew_join
from cartweave.operators.relational.ordering import rank_within_group, running_max
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables

_PRICE_RANK_KEY = ["config_id", "category", "direction"]
_CONFIG_PRODUCT_KEY = ["config_id", PRODUCT_ID_COL]


def member_substitutes(tables: Tables) -> DataFrame:
    """Return the closest-priced substitute for each unsellable ``member_id`` of an active bundle.

    The ``substitute_id`` is sellable, in the config's feed, not in the bundle, and shares a
    category with the member. Ties go to the lowest id. ``price_difference`` is the substitute's
    effective price minus the member's. Both columns are null if no product qualifies.
    """
    configs = select_config_columns(tables.configs, "feed_id")
    sellable_products = tables.products.join(configs, "feed_id").where(is_sellable())
    ranked_products = materialize(
        rank_within_group(
            _explode_price_directions(sellable_products),
            _PRICE_RANK_KEY,
            ["height", PRODUCT_ID_COL],
            "rung",
        )
    )

    active_members = get_active_members(tables.bundles, tables.bundle_items)
    active_members = materialize(active_members.join(configs, "config_id", "left_semi"))
    unsellable = materialize(
        skew_join(active_members, tables.products, PRODUCT_ID_COL).where(
            ~null_as_false(is_sellable())
        )
    )
    members = unsellable.select("bundle_id", *_CONFIG_PRODUCT_KEY)
    start_ranks = skew_join(
        members,
        _assign_starting_ranks(
            _explode_price_directions(unsellable).distinct(), ranked_products
        ),
        _CONFIG_PRODUCT_KEY,
    )
    available_ranks = _skip_taken_ranks(
        materialize(start_ranks),
        taken=skew_join(active_members, ranked_products, _CONFIG_PRODUCT_KEY),
    )

    candidates = ranked_products.withColumnsRenamed(
        {PRODUCT_ID_COL: "substitute_id", "height": "reached"}
    )
    distance = F.col("reached") - F.col("height")
    price_difference = (
        (distance * F.col("direction")).cast(TOTAL_TYPE).alias("price_difference")
    )
    nearest = (
        skew_join(available_ranks, candidates, [*_PRICE_RANK_KEY, "rung"])
        .groupBy(members.columns)
        .agg(
            F.min(F.struct(distance, "substitute_id", price_difference)).alias(
                "nearest"
            )
        )
    )
    return members.join(nearest, members.columns, "left").select(
        "bundle_id",
        F.col(PRODUCT_ID_COL).alias("member_id"),
        "config_id",
        "nearest.substitute_id",
        "nearest.price_difference",
    )


def _explode_price_directions(products: DataFrame) -> DataFrame:
    """Return one row per product, category and direction, with the signed price as ``height``."""
    categories = F.array_distinct(F.array_compact("category_ids"))
    return (
        products.withColumn("category", F.explode(categories))
        .withColumn("direction", F.explode(F.lit([1, -1])))
        .select(
            *_PRICE_RANK_KEY,
            PRODUCT_ID_COL,
            (effective_price() * F.col("direction")).alias("height")
        )
    )


def _assign_starting_ranks(members: DataFrame, ranked_products: DataFrame) -> DataFrame:
    """Assign each member the first rank at or above its signed price; it may be past the last."""
    combined = union_with_label({"member": members, "rung": ranked_products}, "kind")
    with_previous_rank = running_max(
        combined, _PRICE_RANK_KEY, ["height", "kind"], "rung"
    )
    next_rank = (F.zeroifnull("running_max") + 1).alias("rung")
    return with_previous_rank.where(F.col("kind") == "member").select(
        *members.columns, next_rank
    )


def _skip_taken_ranks(start_ranks: DataFrame, taken: DataFrame) -> DataFrame:
    """Advance each rank to the first one not ``taken`` by its bundle, skipping any number."""
    partition_key = ["bundle_id", *_PRICE_RANK_KEY]
    rank_key = [*partition_key, "rung"]
    next_ranks = taken.withColumn("rung", F.col("rung") + 1)
    ranks_by_kind = {"start": start_ranks, "taken": taken, "above": next_ranks}
    flagged_ranks = materialize(
        union_with_label(
            {kind: df.select(rank_key) for kind, df in ranks_by_kind.items()}, "kind"
        )
        .groupBy(rank_key)
        .agg(F.when(F.bool_and(F.col("kind") != "taken"), -F.col("rung")).alias("free"))
    )
    next_free_ranks = running_max(
        flagged_ranks, partition_key, [F.desc("rung")], "free"
    )
    return skew_join(start_ranks, next_free_ranks, rank_key).withColumn(
        "rung", -F.col("running_max")
    )
