"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The four filter stages preserve all input
columns, regardless of their names. No stage truncates long texts. Every stage supports null ids,
duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from spendpanel.llm.decontamination import drop_contaminated
from spendpanel.llm.jobs import (
    BENCHMARK,
    DOCUMENTS,
    SEQUENCE_TOKENS,
    build_training_pieces,
)
from spendpanel.llm.language import fit_language_model, filter_by_language
from spendpanel.llm.packing import pack_pieces
from spendpanel.llm.quality import drop_low_quality
from spendpanel.llm.simhash import drop_near_duplicates
from spendpanel.runtime import RollingCheckpoint


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, very short, repetitive or probably junk."""
    return drop_low_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the languages in ``lang``.

    Documents with a null ``lang`` are still classified; documents with no letters are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null, empty and blank texts form one group. Ties on id are broken by the text hash.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark. Null and empty texts are kept.

    Benchmark items under five words are ignored, since clean texts can match them by chance.
    """
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, checksum and position.

    A null or empty text yields one piece with only the end token. Only overlong texts are split.
    ``spendpanel.llm.packing.assemble_sequences`` combines the pieces into one row per sequence.
    """
    pieces = build_training_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage.

    Each checkpoint is released once the next completes, so at most two corpus copies are stored.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
