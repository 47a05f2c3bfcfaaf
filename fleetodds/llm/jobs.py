"""Jobs that run each operator with production settings on the tables in a data directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetodds.llm.chat import build_chat_windows, parse_windows
from fleetodds.llm.chunk_dedup import drop_repeated_chunks
from fleetodds.llm.corpus import text_or_empty
from fleetodds.llm.line_dedup import drop_repeated_lines
from fleetodds.llm.mixing import MixSettings, cyclic_weights, plan_mix
from fleetodds.llm.near_duplicates import near_duplicate_classes
from fleetodds.llm.neighbours import nearest_neighbours
from fleetodds.llm.packing import Limits, pack_sequences, packed_pieces
from fleetodds.llm.quality import evaluate_quality
from fleetodds.llm.segments import tokenizer_path
from fleetodds.llm.suffix_dedup import drop_repeated_passages
from fleetodds.llm.token_counts import with_token_counts
from fleetodds.sources.tables import read_table

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_LIMITS = Limits(tokens=4096, segments=256, loss_tokens=4096, max_padding=32)

SOURCE_WEIGHTS = (3, 1, 2)
MIX = MixSettings(volume=1.5, max_epochs=2)

NEIGHBOURS = 20
QUERY_STRIDE = 20


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents over the token limit."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return with_token_counts(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near-duplicates."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules for its language."""
    report = evaluate_quality(
        read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return report.verdicts.select("doc_id", *count_columns, "base_failed", "kept")


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of content-defined chunks that also occur in an earlier document."""
    return _build_removal_report(drop_repeated_chunks(read_documents(spark, data_dir)))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    return _build_removal_report(
        drop_repeated_passages(read_documents(spark, data_dir))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, with its source's target."""
    mix = plan_mix(read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS), MIX)
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of duplicate lines dropped per document and a digest of the remaining text."""
    deduplicated = without_shared_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def chat_audit(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the resulting turns and loss text.

    The digest can't be computed incrementally, so unlike formatting, this audit requires each
    conversation's text to fit in a single task.
    """

    def concat_window_field(name: str) -> Column:
        return F.array_join(F.col("windows")[name], "")

    lines = F.transform(
        "new_turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    window = F.struct(
        "first_turn",
        F.array_join(lines, "").alias("turns"),
        F.array_join("loss_texts", "").alias("loss"),
    )
    by_conversation = parse_windows(build_chat_windows(conversations)).groupBy(
        "conv_id"
    )
    return by_conversation.agg(
        F.sum(F.size("new_turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(window)).alias("windows"),
    ).select(
        "conv_id",
        "n_turns",
        F.sha2(concat_window_field("turns"), 256).alias("turns_sha256"),
        F.length(concat_window_field("loss")).cast("long").alias("loss_chars"),
        F.sha2(concat_window_field("loss"), 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("windows").cast("long").alias("n_windows"),
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return read_table(spark, data_dir, "documents")


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them only in the latest one."""
    return drop_repeated_lines(docs, min_chars=20, min_documents=3, keep="last")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and their checksum."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packed_pieces(
        pack_sequences(docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_LIMITS)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def load_sql_statement(name: str) -> str:
    """Load the named DuckDB statement from this package's ``sql`` directory."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _build_removal_report(deduplicated: DataFrame) -> DataFrame:
    has_repeats = (F.col("removed_bytes") > 0).alias("has_repeats")
    return deduplicated.select(
        "doc_id", has_repeats, "removed_bytes", "removed_spans", "text"
    )
