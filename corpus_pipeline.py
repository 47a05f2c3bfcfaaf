"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last preserves the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from fleetodds.llm import jobs
from fleetodds.llm.corpus import with_rewritten_text
from fleetodds.llm.mixing import cyclic_weights, mix_documents
from fleetodds.llm.near_duplicates import drop_near_duplicates
from fleetodds.llm.quality import filter_quality_documents
from fleetodds.session import build_session
from fleetodds.sources.scratch import stage_table, working_tables
from fleetodds.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_quality_documents(docs, read_table(spark, sf_dir, "labels"))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars``. No rows are dropped."""
    return with_rewritten_text(docs, jobs.without_shared_lines)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling or upsampling whole documents to match their weights.

    Upsampled documents keep their ids. Documents with no words are never sampled.
    """
    return mix_documents(docs, cyclic_weights(jobs.SOURCE_WEIGHTS), jobs.MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including repeats, into chunks with token ids and sequence positions."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    *preprocessing_steps, (_, final_step) = STAGES
    docs = jobs.read_documents(spark, sf_dir)
    with working_tables(spark) as stage:
        for _, step in preprocessing_steps:
            docs = stage(step(spark, docs, sf_dir))
        return stage_table(final_step(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
