"""Remove lines duplicated across many documents, such as menus, footers and license notices.

Each line is hashed once. Two Bloom filters then filter out lines that occur only once, so that only
duplicate candidates are shuffled, counted exactly, and assigned a document that retains them.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.llm.batches import to_bytes_list, split_batches
from fleetodds.llm.bloom import find_duplicate_candidates
from fleetodds.llm.corpus import (
    ROW_KEY,
    ROW_KEY_FIELDS,
    bind,
    join_with_skew_salting,
    select_keyed_texts,
    text_or_empty,
    with_findings,
)
from fleetodds.operators.joins import MAX_BROADCAST_BYTES
from fleetodds.sources.scratch import stage_table, working_tables

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z.
    A line of at least ``min_chars`` code points that occurs in ``min_documents`` or more documents is
    dropped from all but the one with the first or last id (per ``keep``), which retains every copy.

    Every row is returned. Null or empty text counts as one empty line and becomes an empty string.
    Duplicate rows count as one document and get the same result, and rows with a null id count as
    the last document. Other columns pass through unless they collide with the count columns. Empty
    input yields empty output.
    """
    if min_documents < 2:
        raise ValueError("a line needs at least two documents to be shared")
    canonical_doc_key = _KEEP_AGGREGATES[keep]("doc_key").alias("keeper")
    line_schema = f"{ROW_KEY_FIELDS}, line int, digest binary"
    lines = select_keyed_texts(docs).mapInArrow(
        partial(_hash_lines, min_chars), line_schema
    )
    with working_tables(docs.sparkSession) as stage:
        candidates = find_duplicate_candidates(stage(lines), max_filter_bytes, stage)
        counts_per_doc = candidates.groupBy("digest", "doc_key").count()
        digest_stats = counts_per_doc.groupBy("digest").agg(
            F.count("*").alias("n_documents"),
            F.sum("count").alias("n_rows"),
            canonical_doc_key,
        )
        shared_digests = stage(
            digest_stats.filter(F.col("n_documents") >= min_documents)
        )
        occurrences = join_with_skew_salting(
            candidates, shared_digests, ["digest"], ["doc_key", "line"]
        )
        duplicates = occurrences.filter(F.col("doc_key") != F.col("keeper"))
        lines_to_drop = stage_table(
            duplicates.groupBy(*ROW_KEY).agg(F.collect_set("line").alias("lines"))
        )
    return with_findings(docs, lines_to_drop, _drop_lines)


def _hash_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        normalized_lines = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        line_indices = np.flatnonzero(
            pc.utf8_length(normalized_lines).to_numpy() >= min_chars
        )
        row_indices = pc.list_parent_indices(lines).to_numpy()[line_indices]
        line_numbers = line_indices - lines.offsets.to_numpy()[row_indices]
        digests = [
            sha256(line).digest()
            for line in to_bytes_list(normalized_lines.take(line_indices))
        ]
        rows = batch.select(ROW_KEY).take(row_indices)
        rows = rows.append_column("line", pa.array(line_numbers, pa.int32()))
        yield rows.append_column("digest", pa.array(digests, pa.binary()))


def _drop_lines(found: Column) -> dict[str, Column]:
    dropped_indices = found["lines"]
    lines = F.split(text_or_empty(), "\n")

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda i: all_lines[i]), "\n"
        )

    return {
        "text": F.when(dropped_indices.isNull(), text_or_empty()).otherwise(
            bind(lines, join_remaining_lines)
        ),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.zeroifnull(F.array_size(dropped_indices)).cast("long"),
    }
