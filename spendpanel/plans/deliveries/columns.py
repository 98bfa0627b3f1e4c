"""Profile schema drift in delivered files and report the columns that the loaders skip.

Loaders select columns by name and silently ignore the rest. If a sender renames a column, or adds
a year as ``2024 est.``, every line is still accepted, and only this report shows the data loss.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from spendpanel.functions.text import trim_padding
from spendpanel.operators.joins import null_safe_join
from spendpanel.plans.deliveries.intake import (
    split_fields_by_kind,
    create_folder_source,
    create_text_source,
    read_deliveries,
    recognise,
)
from spendpanel.plans.deliveries.loads import (
    ELECTION_NUMERIC_COLUMNS,
    ELECTION_TEXT_COLUMNS,
    header_year,
)
from spendpanel.runtime import materialize_as_table
from spendpanel.sources.delivered import missing_as_null, unquote
from spendpanel.sources.ingest import MUNICIPALITY_HEADER
from spendpanel.sources.tables import LEDGER_SOURCE_COLUMNS
from spendpanel.sources.text_files import TextFiles

_PROFILE_KEY = ["kind", "column_name", "treatment"]


def profile_columns(files: TextFiles) -> DataFrame:
    """Return column statistics per file ``kind``, ``column_name`` and ``treatment``.

    A column is ``loaded``, ``ignored``, or ``shadowed`` by an earlier one with the same canonical
    name. It appears in ``n_files`` files, at positions ``first_place`` to ``last_place``, and is
    absent from ``n_files_without`` files of that kind. ``n_cells`` counts its values on accepted
    lines, and ``n_filled`` the non-missing ones. Ledger columns are named by position, and files of
    unknown kind are excluded.

    Cells are counted per file and position before any shuffle, and only those counts are joined to
    the column names.
    """
    recognised = recognise(files.headers).filter("kind != 'unknown'")
    layouts = materialize_as_table(recognised.select("file", "kind", "header"))
    cell_counts = _count_cells(files, layouts)
    file_columns = _classify_columns(layouts).join(
        cell_counts, ["file", "place"], "left"
    )
    profile = file_columns.groupBy(*_PROFILE_KEY).agg(
        count_distinct("file").alias("n_files"),
        (F.min("place") + 1).alias("first_place"),
        (F.max("place") + 1).alias("last_place"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_cells", "n_filled")
        ),
    )
    with_file_counts = null_safe_join(
        profile, layouts.groupBy("kind").count(), ["kind"]
    )
    return with_file_counts.selectExpr(
        *profile.columns, "count - n_files AS n_files_without"
    )


def delivery_columns(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Report the columns in delivered files, their positions, and how many cells are not loaded.

    Reads the ``inbox`` folder if given, and the three delivery tables otherwise.
    """
    if inbox:
        source = create_folder_source(spark, inbox)
    else:
        source = create_text_source(read_deliveries(spark, data_dir))
    return profile_columns(source.read(source.listing))


def _canonical_column_name(name: Column) -> Column:
    """Return a column's canonical name for the file's kind, or null if the loader ignores it."""
    kind = col("kind")
    election_headers = list((ELECTION_TEXT_COLUMNS | ELECTION_NUMERIC_COLUMNS).values())
    return (
        when(kind == "election", when(name.isin(election_headers), name))
        .when(
            (kind == "cost") & (name != MUNICIPALITY_HEADER),
            header_year(name).cast("string"),
        )
        .otherwise(name)
    )


def _classify_columns(layouts: DataFrame) -> DataFrame:
    ledger_names = when(col("kind") == "ledger", lit(list(LEDGER_SOURCE_COLUMNS)))
    names = ledger_names.otherwise(col("header"))
    columns = layouts.withColumn(
        "meanings", transform(names, _canonical_column_name)
    ).select(
        "file", "kind", "meanings", posexplode(names).alias("place", "column_name")
    )
    first_position = array_position("meanings", get("meanings", "place")) - 1
    treatment = when(first_position.isNull(), "ignored").when(
        first_position == col("place"), "loaded"
    )
    return columns.withColumn("treatment", treatment.otherwise("shadowed")).drop(
        "meanings"
    )


def _count_cells(files: TextFiles, layouts: DataFrame) -> DataFrame:
    lines = files.lines_with(
        layouts.selectExpr("file", "kind", "size(header) AS width")
    )
    split_lines = lines.filter("file_line > 1 AND raw_text != ''").withColumn(
        "fields", split_fields_by_kind()
    )
    valid_fields = when(size("fields") == col("width"), col("fields"))
    cells = split_lines.select(
        "file", "kind", posexplode(valid_fields).alias("place", "field")
    )
    text = unquote(col("field"))
    cleaned_text = when(col("kind") == "election", trim_padding(text)).otherwise(text)
    counts = count("*").alias("n_cells"), count(missing_as_null(cleaned_text)).alias(
        "n_filled"
    )
    return cells.groupBy("file", "place").agg(*counts)
