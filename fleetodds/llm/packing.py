"""Pack examples into training sequences under token, segment and loss-token limits.

An example's size is the vector (tokens, 1 segment, loss tokens). Sequences are filled using the
dot-product heuristic for vector bin packing (Panigrahy et al., 2011): among the examples that fit,
select the one best aligned with the remaining capacity.

Each task tokenizes and packs its own partition using a bounded pool, so token ids are never
shuffled and the order of a mix is approximately preserved.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetodds.llm.batches import split_batches
from fleetodds.llm.corpus import text_or_empty
from fleetodds.llm.encoding import ID_TYPE, Encoder
from fleetodds.llm.segments import SEGMENT_BATCH_BYTES, load_once_per_worker

_SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, loss_tokens long, input_ids binary,
    pieces array<struct<
        doc_id long, start long, length long, doc_tokens long, offset long, loss_tokens long>>
"""
_SEQUENCES_PER_BATCH = 128


@dataclass(frozen=True)
class Limits:
    """Capacity limits for a single sequence.

    If no whole example fits and more than ``max_padding`` tokens remain, an example is split to
    fill them. With ``None``, only examples that exceed a limit on their own are split.
    """

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096
    max_padding: int | None = None

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit of a sequence must be at least 1")


@dataclass(frozen=True)
class Piece:
    """Contiguous token ids of one example; the first ``prompt_tokens`` are masked from the loss."""

    doc_id: int | None
    doc_tokens: int
    ids: np.ndarray
    prompt_tokens: int = 0
    start: int = 0

    @property
    def loss_tokens(self) -> int:
        return len(self.ids) - self.prompt_tokens

    @property
    def size(self) -> tuple[int, int, int]:
        return len(self.ids), 1, self.loss_tokens

    def cut(self, max_tokens: int, max_loss_tokens: int) -> tuple["Piece", "Piece"]:
        """Split into the longest prefix within both limits and the remainder."""
        length = min(len(self.ids), max_tokens, self.prompt_tokens + max_loss_tokens)
        prompt_length = min(self.prompt_tokens, length)
        return replace(
            self, ids=self.ids[:length].copy(), prompt_tokens=prompt_length
        ), replace(
            self,
            ids=self.ids[length:],
            prompt_tokens=self.prompt_tokens - prompt_length,
            start=self.start + length,
        )


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    limits: Limits = Limits(),
    prompt_column: str | None = None,
    pad_id: int = 0,
    pool_size: int = 2048,
) -> DataFrame:
    """Tokenize every row and pack the token ids, returning one row per sequence.

    An example consists of an optional prompt, the text and ``eos_id``; only the prompt is masked
    from the loss. Null or empty text contributes just ``eos_id``, and long text is split into as
    many pieces as needed. Every row is packed, including duplicates, and null ids are preserved.
    Other columns are ignored, and empty input produces no sequences. Ties between examples that fit
    equally well are broken by input order.

    ``input_ids`` holds little-endian unsigned 32-bit ids, padded to the token limit unless
    ``n_tokens`` is a power of two. Each entry in ``pieces`` maps a span of an example to its
    ``offset``; its last ``loss_tokens`` tokens count towards the loss. Sequence ids are unique but
    not consecutive.

    The result depends on partitioning and order, so pass a materialized or sorted table to make
    task retries deterministic. Each partition ends with a partially filled sequence.
    """
    get_encoder = load_once_per_worker(docs.sparkSession, tokenizer_file, Encoder)
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            pack(_tokenize_examples(batches, get_encoder(), eos_id), limits, pool_size)
        )
        for batch in batched(sequences, _SEQUENCES_PER_BATCH):
            rows = [
                _build_sequence_row(index, pieces, limits, pad_id)
                for index, pieces in batch
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    prompt = F.coalesce(prompt_column, F.lit("")) if prompt_column else F.lit("")
    examples = docs.select(
        F.col("doc_id").cast("long"),
        prompt.alias("prompt"),
        text_or_empty().alias("text"),
    )
    id_offset = F.shiftleft(F.spark_partition_id().cast("long"), 32)
    packed = examples.mapInArrow(pack_partition, schema)
    return packed.withColumn("sequence_id", id_offset + F.col("sequence_id"))


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``ids`` sliced from ``input_ids``."""
    id_bytes = ID_TYPE.itemsize
    ids = F.expr(
        f"substring(input_ids, int(offset * {id_bytes} + 1), int(length * {id_bytes}))"
    )
    pieces = sequences.select("sequence_id", "input_ids", F.inline("pieces"))
    return pieces.withColumn("ids", ids).drop("input_ids")


def pack(
    examples: Iterable[Piece], limits: Limits, pool_size: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence, selected from a pool that is refilled when half empty."""
    pending = _split_to_limits(examples, limits)
    pool = []
    while pool := pool + list(islice(pending, pool_size - len(pool))):
        refill_threshold = pool_size // 2 if len(pool) == pool_size else 0
        sizes = np.array([piece.size for piece in pool]).T.copy()
        available = np.ones(len(pool), bool)
        while np.count_nonzero(available) > refill_threshold:
            yield _pack_next_sequence(pool, sizes, available, limits)
        pool = [pool[index] for index in np.flatnonzero(available)]


def _pack_next_sequence(
    pool: list[Piece], sizes: np.ndarray, available: np.ndarray, limits: Limits
) -> list[Piece]:
    """Select the pieces for one sequence, updating the pool state in place.

    The sequence starts with the oldest piece. Otherwise large pieces would always be packed first,
    leaving a pool of small ones that hit the segment limit.
    """
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    remaining, selected = capacity.copy(), []
    candidates = np.flatnonzero(available)
    best = candidates[0]
    while True:
        selected.append(pool[best])
        available[best] = False
        remaining -= sizes[:, best]
        candidates = candidates[
            available[candidates]
            & (sizes.take(candidates, 1) <= remaining[:, None]).all(0)
        ]
        if not len(candidates):
            break
        best = candidates[
            np.argmax((remaining / capacity**2) @ sizes.take(candidates, 1))
        ]
    exceeds_max_padding = (
        limits.max_padding is not None and remaining[0] > limits.max_padding
    )
    if exceeds_max_padding and remaining.all() and available.any():
        longest = np.argmax(sizes[0] * available)
        prefix, pool[longest] = pool[longest].cut(int(remaining[0]), int(remaining[2]))
        sizes[:, longest] = pool[longest].size
        selected.append(prefix)
    return selected


def _split_to_limits(examples: Iterable[Piece], limits: Limits) -> Iterator[Piece]:
    for remainder in examples:
        while len(remainder.ids):
            prefix, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
            yield prefix


def _tokenize_examples(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[Piece]:
    eos = np.array([eos_id], np.uint32)
    for batch in split_batches(batches, SEGMENT_BATCH_BYTES):
        prompts = encoder.encode(batch["prompt"])
        texts = encoder.encode(batch["text"])
        for doc_id, prompt, text in zip(
            batch["doc_id"].to_pylist(), prompts, texts, strict=True
        ):
            ids = np.concatenate([prompt, text, eos])
            yield Piece(doc_id, len(ids), ids, len(prompt))


def _build_sequence_row(
    sequence_id: int, pieces: list[Piece], limits: Limits, pad_id: int
) -> dict:
    n_tokens = sum(len(piece.ids) for piece in pieces)
    ids = np.full(
        n_tokens if n_tokens.bit_count() == 1 else limits.tokens, pad_id, ID_TYPE
    )
    entries, offset = [], 0
    for piece in pieces:
        length = len(piece.ids)
        ids[offset : offset + length] = piece.ids
        entries.append(
            (
                piece.doc_id,
                piece.start,
                length,
                piece.doc_tokens,
                offset,
                piece.loss_tokens,
            )
        )
        offset += length
    return {
        "sequence_id": sequence_id,
        "n_tokens": n_tokens,
        "loss_tokens": sum(piece.loss_tokens for piece in pieces),
        "input_ids": ids.tobytes(),
        "pieces": entries,
    }
