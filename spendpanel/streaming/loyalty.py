"""Incrementally update the loyalty panel as reported share lines arrive."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from spendpanel.operators.joins import null_safe_join
from spendpanel.operators.ranking import keep_first
from spendpanel.operators.reshape import find_year_columns
from spendpanel.plans.loyalty.panel import build_panel, build_population_spine
from spendpanel.plans.loyalty.reported import PANEL_KEY, SHARE_KEY, normalize_shares
from spendpanel.runtime import materialize, create_report_df
from spendpanel.sources.store import Store
from spendpanel.streaming.sink import start_merge_query


def maintain_loyalty_panel(
    reported: DataFrame, population: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``loyalty_panel`` to match a full rebuild from all lines received.

    Each batch is appended to a log table. A line affects its own year and the next panel year, so
    only those rows are recomputed, from the log and panel partitions for the surrounding years.
    The population table is read once, to initialize the panel's rows.
    """
    share_log = store.maintained("share_lines", PANEL_KEY)
    panel = store.maintained("loyalty_panel", PANEL_KEY)
    lines = normalize_shares(reported).select(
        *SHARE_KEY, "line_no", "share", "total_revenue"
    )
    if not panel.exists():
        empty_df = create_report_df(store.spark, [], lines.schema.toDDL())
        panel.replace(build_panel(empty_df, build_population_spine(population)))
    # The gap between consecutive panel years exceeds 1 only if the population table skips years.
    max_year_gap = max(
        (b - a for a, b in pairwise(find_year_columns(population.columns))), default=1
    )

    def expand_year_range(keys: DataFrame, lookback: int) -> DataFrame:
        shifted = keys.withColumn(
            "shift", expr(f"explode(sequence({-lookback}, {max_year_gap}))")
        )
        expanded_keys = shifted.selectExpr(
            "municipality", "try_add(fiscal_year, shift) AS fiscal_year"
        )
        return expanded_keys.distinct()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines = materialize(batch_df)
        share_log.append(new_lines, batch_id)
        keys = materialize(new_lines.select(*PANEL_KEY).distinct())
        input_keys = expand_year_range(keys, max_year_gap)
        affected_keys = expand_year_range(keys, 0)
        rebuilt_panel = build_panel(
            keep_first(share_log.read(input_keys), SHARE_KEY, "line_no"),
            panel.read(input_keys).select(*PANEL_KEY, "inhabitants"),
        )
        panel.upsert(
            null_safe_join(rebuilt_panel, affected_keys, PANEL_KEY, "left_semi"),
            affected_keys,
            batch_id,
        )

    return start_merge_query(
        lines.dropna(subset=PANEL_KEY), store, "loyalty_panel", merge_batch, every
    )
