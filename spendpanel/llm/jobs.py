"""Jobs that run each operator on its full input table in a data directory with production settings."""

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    length,
    lit,
    lower,
    lpad,
    sort_array,
)

from spendpanel.llm.chat import format_windows, parse_windows
from spendpanel.llm.corpus import assign_fold, join_salted
from spendpanel.llm.decontamination import flag_contaminated
from spendpanel.llm.language import fit_language_model, identify_languages
from spendpanel.llm.licenses import scan_licenses
from spendpanel.llm.merkle import build_manifest, leaf_hash
from spendpanel.llm.packing import pack_pieces
from spendpanel.llm.quality import score_quality
from spendpanel.llm.resampling import resample
from spendpanel.llm.simhash import find_near_duplicate_groups
from spendpanel.llm.suffix_tree import fit_suffix_tree, score_texts
from spendpanel.llm.token_counts import count_tokens
from spendpanel.llm.tokens import tokenize_pieces
from spendpanel.llm.urls import ALLOW, BLOCK, filter_urls
from spendpanel.llm.warc_reader import read_warc
from spendpanel.llm.warc_writer import PAGE_ID_FIELD, payload_digest, write_warc
from spendpanel.runtime import materialize_as_table, new_run_dir
from spendpanel.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
BENCHMARK = InputTable("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = InputTable("pages", {"page_id": "bigint", "url": "string", "html": "string"})
CONVERSATIONS = InputTable(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
# Advertising, gambling, pharmacy and spam domains, blocked when no URL rule matches.
BLOCKED_DOMAINS = (
    "ads-track.example.com",
    "casino-win.example.com",
    "cheap-pills.example.com",
    "free-bets.example.com",
    "spam-farm.example.com",
)
# Placeholder, since the pages table has no capture timestamp.
UNKNOWN_CAPTURE_TIME = "1970-01-01T00:00:00Z"


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document to determine training eligibility."""
    return scan_licenses(DOCUMENTS.read(spark, data_dir))


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training windows with a loss mask."""
    return format_windows(CONVERSATIONS.read(spark, data_dir), SEQUENCE_TOKENS)


def compute_window_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests from the parsed windows.

    Use these to verify that no turn was lost and that each assistant message is in the loss mask
    exactly once. Partial digests cannot be merged, so unlike formatting, this audit always collects
    each conversation into a single row.
    """
    turn_lines = (
        r"transform(new_turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    parts = parse_windows(windows).selectExpr(
        "conv_id",
        "size(new_turns) AS n_turns",
        "length(text) AS formatted_chars",
        f"""struct(first_turn, array_join({turn_lines}, '') AS turns,
            array_join(loss_texts, '') AS loss) AS part""",
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sum("formatted_chars").alias("formatted_chars"),
        sort_array(collect_list("part")).alias("parts"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(parts.turns, ''), 256) AS turns_sha256",
        "bigint(length(array_join(parts.loss, ''))) AS loss_chars",
        "sha2(array_join(parts.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
        "bigint(size(parts)) AS n_windows",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or near-exact match of a benchmark passage."""
    return flag_contaminated(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    documents = DOCUMENTS.read(spark, data_dir)
    is_held_out = assign_fold(5) == 0
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Iterable[tuple[str, str, str]] = URL_RULES,
    blocked_domains: Iterable[str] = BLOCKED_DOMAINS,
) -> DataFrame:
    """Return the crawl policy's allow or block verdict and the matching rule for each page URL."""
    return filter_urls(
        PAGES.read(spark, data_dir),
        _literal_table(spark, rules, ["host", "path", "verdict"]),
        _literal_table(spark, zip(blocked_domains), ["domain"]),
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    documents = DOCUMENTS.read(spark, data_dir)
    is_held_out = assign_fold(7) == 2
    tree = fit_suffix_tree(documents.filter(~is_held_out))
    return score_texts(documents.filter(is_held_out), tree, with_training=True).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.vocabulary.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "mean_context",
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces of token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = _tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    return tokenize_pieces(
        documents, path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, by_word=True
    )


def packing_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's checksum and its position in the packed sequences."""
    pieces = build_training_pieces(DOCUMENTS.read(spark, data_dir), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter, with the main underlying metrics."""
    return score_quality(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "good_probability",
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gzip_level: int | None = 1,
) -> DataFrame:
    """Write all pages as WARC files in ``out_dir``, then read them back and summarize each record.

    Revisit records report the actual payload size and digest of the response they reference.
    """
    warc_dir = out_dir or new_run_dir(spark)
    write_warc(
        PAGES.read(spark, data_dir),
        warc_dir,
        UNKNOWN_CAPTURE_TIME,
        gzip_level=gzip_level,
    )
    records = read_warc(spark, warc_dir).select(
        col("fields")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        "record_type",
        coalesce("refers_to", "record_id").alias("response"),
    )
    records = materialize_as_table(records)
    responses = records.filter("record_type = 'response'")
    payloads = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response"
    )
    resolved_revisits = join_salted(revisits, payloads, "response", "page_id")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response"
    )


def build_document_manifest(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Build a Merkle manifest with one subtree per language, passing through ``extra_cols``."""
    leaves = documents.select(
        "doc_id", "lang", leaf_hash(LEAF_FIELDS).alias("leaf"), *extra_cols
    )
    return build_manifest(leaves, group="lang", order="doc_id")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dataset's Merkle root and an inclusion proof for each document."""
    return build_document_manifest(DOCUMENTS.read(spark, data_dir))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the 512-token limit."""
    path = _tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER_FILE)
    counts = count_tokens(DOCUMENTS.read(spark, data_dir), path)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark and rank the 25% that are sampled."""
    return resample(DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir))


JOBS = (
    license_scan,
    chat_windows,
    benchmark_contamination,
    language_id,
    url_verdicts,
    suffix_tree_scores,
    packing_index,
    simhash_groups,
    quality_verdicts,
    archived_pages,
    dataset_manifest,
    token_counts,
    importance_sample,
)


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _literal_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: list[str]
) -> DataFrame:
    """Build a small DataFrame of strings, embedded as literals in the query plan."""
    values = array(*(lit(list(row)) for row in rows)).cast("array<array<string>>")
    exploded_df = spark.range(1).select(explode(values).alias("row"))
    return exploded_df.select(
        *(col("row")[i].alias(name) for i, name in enumerate(columns))
    )
