"""Determine each council's majority bloc and how it changed between elections."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, lit, stddev_samp, when

from spendpanel.functions.arithmetic import sum_or_zero
from spendpanel.functions.text import trim_padding, upper_key
from spendpanel.operators.joins import null_safe_join, union_by_name
from spendpanel.plans.loyalty.panel import read_panel, select_sample
from spendpanel.sources.tables import ELECTION_2015, ELECTION_2019

FLIP_LABELS = ("Left_to_Right", "Right_to_Left")


@dataclass(frozen=True)
class Blocs:
    """Case-sensitive party codes of the two blocs. Any other code belongs to neither."""

    left: Sequence[str] = ("A", "SV", "RØDT", "MDG", "SP")
    right: Sequence[str] = ("H", "FrP", "V", "KrF")

    def of(self, party_code: Column) -> Column:
        """Map a party code to its bloc: ``Left``, ``Right`` or ``Other``."""
        return (
            when(party_code.isin(*self.left), "Left")
            .when(party_code.isin(*self.right), "Right")
            .otherwise("Other")
        )


NATIONAL_BLOCS = Blocs()


def majority(left_seats: Column, right_seats: Column) -> Column:
    """Return the larger bloc, or ``Other`` on a tie. Seats outside the two blocs are ignored."""
    return (
        when(left_seats > right_seats, "Left")
        .when(right_seats > left_seats, "Right")
        .otherwise("Other")
    )


def classify_majority_change(before: Column, after: Column) -> Column:
    """Label a majority transition. Nulls and transitions to or from a tie are ``Unclear``."""
    transition = concat(before, lit("_to_"), after)
    return (
        when(before == after, "NoChange")
        .when(transition.isin(*FLIP_LABELS), transition)
        .otherwise("Unclear")
    )


def aggregate_seats_by_bloc(
    results: DataFrame,
    group_cols: Sequence[Column | str],
    blocs: Blocs = NATIONAL_BLOCS,
) -> DataFrame:
    """Sum the seats won per council and bloc, and add the majority bloc."""
    trimmed = results.withColumn("partikode", trim_padding("partikode"))
    with_bloc = trimmed.withColumn("bloc", blocs.of(col("partikode")))
    seats = col("antall_mandater")
    bloc = col("bloc")
    totals = with_bloc.groupBy(*group_cols).agg(
        *(
            sum_or_zero(when((bloc == name) & (seats > 0), seats)).alias(
                f"{name.lower()}_seats"
            )
            for name in ("Left", "Right", "Other")
        )
    )
    return totals.withColumn(
        "majority", majority(col("left_seats"), col("right_seats"))
    )


def compute_council_seats(
    election: DataFrame, blocs: Blocs = NATIONAL_BLOCS
) -> DataFrame:
    """Sum seats by bloc for each distinct municipality spelling with any seats won."""
    name = trim_padding("kommunenavn").alias("kommunenavn")
    return aggregate_seats_by_bloc(
        election.filter("antall_mandater > 0"), [name], blocs
    )


def compare_elections(
    earlier: DataFrame,
    later: DataFrame,
    blocs: Blocs = NATIONAL_BLOCS,
    years: tuple[int, int] = (2015, 2019),
) -> DataFrame:
    """Left-join the earlier election to the later one by council name and label majority changes.

    Names are upper-cased only after seats are aggregated, so spellings that differ in case within
    one election produce separate rows.
    """
    majority_cols = [f"majority_{year}" for year in years]
    before, after = (
        compute_council_seats(election, blocs).select(
            upper_key("kommunenavn").alias("municipality"),
            col("majority").alias(col_name),
        )
        for election, col_name in zip((earlier, later), majority_cols, strict=True)
    )
    joined = null_safe_join(before, after, ["municipality"], "left")
    return joined.withColumn(
        "change_majority", classify_majority_change(*map(col, majority_cols))
    )


def get_change_per_municipality(changes: DataFrame) -> DataFrame:
    """Return one change label per municipality, or ``Ambiguous`` if it has multiple rows."""
    label = when(count("*") == 1, F.min("change_majority")).otherwise("Ambiguous")
    return changes.groupBy("municipality").agg(label.alias("change_majority"))


def summarise_by_change(sample: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute mean loyalty and spending per inhabitant by majority change and year."""
    labelled = sample.join(get_change_per_municipality(changes), "municipality", "left")
    has_population = col("inhabitants") > 0
    spending, population = (
        F.sum(when(has_population, col(name)))
        for name in ("total_revenue", "inhabitants")
    )
    return (
        labelled.fillna({"change_majority": "Unmatched"})
        .groupBy("change_majority", "fiscal_year")
        .agg(
            count("*").alias("n_municipalities"),
            avg("loyalty_adj").alias("mean_loyalty"),
            stddev_samp("loyalty_adj").alias("sd_loyalty"),
            (spending / population).alias("revenue_per_capita"),
        )
    )


def bloc_seats(
    spark: SparkSession, data_dir: str, blocs: Blocs = NATIONAL_BLOCS
) -> DataFrame:
    """Return each council's left, right and other seat counts for 2015 and 2019.

    Names are case-sensitive, so two spellings of a municipality produce two rows.
    """
    return union_by_name(
        compute_council_seats(table.read(spark, data_dir), blocs).select(
            lit(year).alias("election_year"), "*"
        )
        for year, table in ((2015, ELECTION_2015), (2019, ELECTION_2019))
    )


def bloc_change(
    spark: SparkSession, data_dir: str, blocs: Blocs = NATIONAL_BLOCS
) -> DataFrame:
    """Classify how each 2015 council's majority changed in the 2019 election.

    A council that no longer exists in 2019, usually because of a merger, is ``Unclear``.
    """
    earlier = ELECTION_2015.read(spark, data_dir)
    later = ELECTION_2019.read(spark, data_dir)
    return compare_elections(earlier, later, blocs)


def loyalty_by_bloc_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exploratory sample means of loyalty and spending by election outcome and year.

    Municipalities without a unique election match are kept as ``Ambiguous`` or ``Unmatched``.
    """
    sample = select_sample(read_panel(spark, data_dir))
    return summarise_by_change(sample, bloc_change(spark, data_dir))
