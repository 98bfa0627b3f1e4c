"""A lossless CSV format for exporting tables to tools that cannot read Parquet."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless given a
# different null marker, so use two Unicode noncharacters, which should not occur in exchanged text.
_UNUSED_NULL_MARKER = "\ufdd0\ufdd1"


def write_csv(writer: DataFrameWriter, path: str) -> None:
    """Write comma-separated CSV with a header, preserving whitespace, empty strings and nulls."""
    writer.options(**_CSV_OPTIONS).csv(path)


def read_typed_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``, failing on a header mismatch or a malformed line."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
    )
