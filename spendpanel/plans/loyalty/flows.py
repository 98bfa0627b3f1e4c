"""Market share flows between suppliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr, greatest, when

from spendpanel.operators.joins import with_group_aggregates
from spendpanel.plans.loyalty.reported import (
    PANEL_KEY,
    align_shares,
    read_deduplicated_shares,
)
from spendpanel.runtime import materialize, repartition_for_parallelism

# Smaller share changes are treated as floating-point noise.
MIN_SHARE_CHANGE = 1e-9
TILE_SIZE = 256


def compute_supplier_flows(aligned: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Allocate each market's lost share to its gainers and sum per loser-gainer pair.

    This is the sparse matrix product of losses and gains over markets, with one output row per
    pair that co-occurs in a market. To limit skew, large markets are split across tasks in tiles
    of about ``tile_size`` losers by ``tile_size`` gainers. Markets with only gains or only losses,
    such as a municipality's first year, are excluded.
    """
    delta = col("move")
    changes = aligned.withColumn("move", col("share_t") - col("share_tm1")).filter(
        expr("municipality IS NOT NULL AND supplier IS NOT NULL")
        & (F.abs(delta) > MIN_SHARE_CHANGE)
    )
    changes_with_totals = with_group_aggregates(
        changes.select(*PANEL_KEY, "supplier", "move"),
        PANEL_KEY,
        moved=greatest(F.sum(when(delta > 0, delta)), F.sum(when(delta < 0, -delta))),
        loser_tiles=ceil(count_if(delta < 0) / tile_size),
        gainer_tiles=ceil(count_if(delta > 0) / tile_size),
    )
    eligible_changes = materialize(
        changes_with_totals.filter("loser_tiles > 0 AND gainer_tiles > 0")
    )
    join_keys = [*PANEL_KEY, "loser_tile", "gainer_tile"]
    losers = eligible_changes.filter(delta < 0).selectExpr(
        *PANEL_KEY,
        "pmod(xxhash64(supplier), loser_tiles) AS loser_tile",
        "explode(sequence(0, gainer_tiles - 1)) AS gainer_tile",
        "supplier AS from_supplier",
        "-move AS loss",
    )
    gainers = eligible_changes.filter(delta > 0).selectExpr(
        *PANEL_KEY,
        "explode(sequence(0, loser_tiles - 1)) AS loser_tile",
        "pmod(xxhash64(supplier), gainer_tiles) AS gainer_tile",
        "supplier AS to_supplier",
        "move / moved AS portion",
    )
    return (
        repartition_for_parallelism(losers, *join_keys)
        .join(gainers, join_keys)
        .groupBy("from_supplier", "to_supplier")
        .agg(expr("sum(loss * portion)").alias("flow"), count("*").alias("n_markets"))
    )


def share_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the market share transferred between each pair of competing suppliers.

    The report does not record where lost share went, so it is attributed to the market's gainers in
    proportion to their gains.
    """
    return compute_supplier_flows(
        align_shares(read_deduplicated_shares(spark, data_dir))
    )
