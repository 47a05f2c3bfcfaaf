"""Mix sources by target weight, interleaved so that any contiguous range preserves the mix.

Each source's documents are shuffled once per epoch and split into blocks of equal word count.
Slot ``i`` of the schedule is assigned to the source whose cumulative weight interval contains the
i-th van der Corput point, and a source's r-th slot holds its r-th block. Any ``n`` consecutive
slots deviate from the weights by about ``log n`` blocks, versus ``sqrt n`` for random sampling.

Only the DataFrame API is used, and no source is ever ranked or summed in a single task.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.llm.corpus import hint_shuffle_hash, row_key, text_or_empty
from fleetodds.operators.joins import lookup_join
from fleetodds.operators.ranking import row_numbers, running_totals
from fleetodds.sources.scratch import stage_table

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
SourceWeighter = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CONTENT_KEY = ("doc_key", "content_hash")
_LEAST_WORDS_PER_TASK = 2**20


@dataclass(frozen=True)
class MixSettings:
    """Mix size (``volume`` times the corpus word count) and per-document cap (``max_epochs``)."""

    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 4096
    seed: int = 0

    def __post_init__(self):
        if self.volume < 0 or min(self.max_epochs, self.block_words) < 1:
            raise ValueError(
                "the volume can't be negative, and epochs and blocks must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling and ordering plan for a mix.

    ``documents`` has one row per input row: a unique ``row`` id, ``doc_id``, ``source``, ``size``,
    and the source's ``source_size`` and ``target``. ``pieces`` maps each document span (``row``,
    ``start`` word, length in ``words``) and ``epoch`` to a ``slot`` and an ``offset`` within it.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the documents with their sampled word count as ``taken``, including repeats."""
        word_counts = self.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
        return self.documents.join(word_counts, "row", "left").fillna(0, "taken")


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeighter:
    """Return a weighter that looks up each source's weight by name."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    weight = F.coalesce(*cases, F.lit(float(default)))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> SourceWeighter:
    """Return a weighter that assigns weights round-robin in source code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = row_numbers(sources, [F.asc_nulls_last("source")], "turn")
        index = ((F.col("turn") - 1) % len(weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit(list(map(float, weights)))[index]
        ).drop("turn")

    return add_weights


def plan_mix(
    docs: DataFrame, weighter: SourceWeighter, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Plan which document spans to sample and their order. Texts are read once and never shuffled.

    The volume is allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources by weight. Each source
    contributes exactly its target, rounded to a word, so its last document and last block may be
    partial.

    Null is treated as a separate source. Null and empty texts have size 0 and produce no pieces,
    nor do sources without a positive weight. Every row counts as a document, even with a null or
    duplicate id, and other columns are ignored. Apart from the ``row`` ids of identical rows, the
    plan depends only on the input rows and the seed. Empty input produces an empty plan.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    source = F.col("source").cast("string")
    doc_sizes = stage_table(
        docs.select(row_id, "doc_id", *_content_key(), source, size)
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stage_table(_with_quotas(weighter(stage_table(source_sizes)), settings))
    documents = lookup_join(
        doc_sizes, sources.drop("first_block", "n_blocks"), ["source"], "inner"
    )
    blocks = _split_into_blocks(documents, settings)
    pieces = blocks.join(_schedule_blocks(sources), ["source_no", "block"]).drop(
        "source_no", "block"
    )
    return MixPlan(
        documents.select("row", "doc_id", "source", "size", "source_size", "target"),
        pieces,
    )


def mix_documents(
    docs: DataFrame, weighter: SourceWeighter, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return rows in ``plan_mix`` order, once per epoch that samples at least half of the text.

    Texts are never split, so a source deviates from its target by at most half a document.
    """
    pieces = plan_mix(docs, weighter, settings).pieces
    midpoint_pieces = pieces.filter(
        "start <= (size - 1) div 2 AND (size - 1) div 2 < start + words"
    )
    positions = stage_table(midpoint_pieces.select(*_CONTENT_KEY, "slot", "offset"))
    keyed = docs.select(*_content_key(), F.struct("*").alias("document"))
    scheduled = keyed.dropDuplicates(list(_CONTENT_KEY)).join(
        hint_shuffle_hash(positions), list(_CONTENT_KEY)
    )
    # Slots are evenly filled, so partition by slot range and skip a global sort's sampling pass.
    n_slots = positions.select(F.zeroifnull(F.max("slot"))).first()[0] + 1
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(
        n_partitions, n_slots * settings.block_words // _LEAST_WORDS_PER_TASK + 1
    )
    with_range = scheduled.withColumn(
        "range", F.expr(f"int(slot * {n_partitions} div {n_slots})")
    )
    ordered = with_range.repartitionById(n_partitions, "range").sortWithinPartitions(
        "slot", "offset"
    )
    return ordered.select("document.*")


def _content_key() -> list[Column]:
    doc_key, text_hash = row_key()
    return [
        doc_key,
        F.xxhash64(text_hash, F.col("source").cast("string")).alias("content_hash"),
    ]


def _with_quotas(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add each source's target, integer word ``quota`` and global block range."""
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * settings.max_epochs
    target = F.least(
        cap, weight * _words_per_weight(sources, weight, cap, settings.volume)
    )
    quotas = sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.round(target).cast("long").alias("quota"),
    ).withColumn("n_blocks", F.ceil(F.col("quota") / settings.block_words))
    return running_totals(quotas, ["source"], ["n_blocks"]).select(
        *quotas.columns,
        F.monotonically_increasing_id().alias("source_no"),
        (F.col("running_n_blocks") - F.col("n_blocks")).alias("first_block"),
    )


def _words_per_weight(
    sources: DataFrame, weight: Column, cap: Column, volume: float
) -> float:
    """Compute words per unit of weight by water-filling until no more sources reach their cap."""
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.select(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return level
        level = next_level


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of each source.

    Scaled to the next power of two, van der Corput points are bit-reversed integers. Points beyond
    the last block are skipped, so every block gets exactly one slot, but slots are not consecutive.
    """
    active_sources = sources.filter("n_blocks > 0").select(
        "source_no", "first_block", "n_blocks"
    )
    n_blocks, n_sources = active_sources.select(
        F.zeroifnull(F.sum("n_blocks")), F.count("*")
    ).first()
    n_bits = max((n_blocks - 1).bit_length(), 1)
    point = F.conv(F.reverse(F.lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("long")
    slots = sources.sparkSession.range(2**n_bits).select(
        F.col("id").alias("slot"), point.alias("at")
    )
    # Bin by the average blocks per source to turn the point-to-source range join into an equi-join.
    bin_size = math.ceil(n_blocks / n_sources) if n_sources else 1
    bins_sql = f"sequence(first_block div {bin_size}, (first_block + n_blocks - 1) div {bin_size})"
    source_bins = active_sources.withColumn("cell", F.explode(F.expr(bins_sql)))
    points = slots.filter(F.col("at") < n_blocks).withColumn(
        "cell", F.expr(f"at div {bin_size}")
    )
    candidates = lookup_join(points, source_bins, ["cell"], "inner")
    matched = candidates.filter("first_block <= at AND at < first_block + n_blocks")
    ranked = row_numbers(
        matched.select("source_no", "slot"), ["slot"], "rank", by=["source_no"]
    )
    return ranked.select("source_no", "slot", (F.col("rank") - 1).alias("block"))


def _split_into_blocks(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Concatenate each source's shuffled epochs, truncate to its quota, and split into blocks."""
    epochs = F.expr("sequence(0, (quota - 1) div source_size)")
    doc_epochs = documents.filter("size > 0 AND quota > 0").select(
        *("row", "doc_id", *_CONTENT_KEY, "size", "source_no", "quota"),
        F.explode(epochs).alias("epoch"),
    )
    sort_key = F.xxhash64(F.lit(settings.seed), "epoch", *_CONTENT_KEY)
    cumulative = running_totals(
        doc_epochs.withColumn("lot", sort_key),
        ["epoch", "lot", "row"],
        ["size"],
        by=["source_no"],
    )
    spans = cumulative.selectExpr(
        "*", "running_size - size AS first", "least(running_size, quota) AS stop"
    ).filter("first < stop")
    block_size = settings.block_words
    block_ids = F.expr(f"sequence(first div {block_size}, (stop - 1) div {block_size})")
    start_sql = f"greatest(first, block * {block_size})"
    return spans.withColumn("block", F.explode(block_ids)).selectExpr(
        *("row", "doc_id", *_CONTENT_KEY, "size", "epoch", "source_no", "block"),
        f"{start_sql} - first AS start",
        f"least(stop, (block + 1) * {block_size}) - {start_sql} AS words",
        f"{start_sql} - block * {block_size} AS offset",
    )
