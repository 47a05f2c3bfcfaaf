"""Merge and remove text spans, represented as ``start`` and ``end`` UTF-8 byte offsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetodds.llm.corpus import ROW_KEY, bind, text_or_empty, with_findings

_SPANS_TYPE = "array<struct<start int, end int>>"


def merge_spans(spans: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Merge overlapping or adjacent spans per row key, then drop those shorter than ``min_bytes``.

    A span that starts later than another must not end before it.
    """

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(left["end"] < right["start"], F.lit(True))

        start_spans = F.filter(
            sorted_spans, lambda span, i: has_gap(F.get(sorted_spans, i - 1), span)
        )
        end_spans = F.filter(
            sorted_spans, lambda span, i: has_gap(span, F.get(sorted_spans, i + 1))
        )
        merged = F.arrays_zip(start_spans["start"], end_spans["end"]).cast(_SPANS_TYPE)
        return F.filter(merged, lambda span: span["end"] - span["start"] >= min_bytes)

    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    return spans.groupBy(*ROW_KEY).agg(bind(sorted_spans, merge_sorted).alias("spans"))


def remove_spans(docs: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Remove the spans from each ``text``, and add ``removed_spans`` and ``removed_bytes``."""
    return with_findings(docs, merged_spans, _strip_spans)


def _strip_spans(found: Column) -> dict[str, Column]:
    spans = F.coalesce(found["spans"], F.array().cast(_SPANS_TYPE))

    def build_remaining_text(text_bytes: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(text_bytes))
        fragments = F.zip_with(
            starts, ends, lambda start, end: text_bytes.substr(start + 1, end - start)
        )
        return F.array_join(fragments.cast("array<string>"), "")

    remaining_text = bind(text_or_empty().cast("binary"), build_remaining_text)
    zero = F.lit(0).cast("long")
    return {
        "text": F.when(F.size(spans) == 0, text_or_empty()).otherwise(remaining_text),
        "removed_spans": spans,
        "removed_bytes": F.aggregate(
            spans, zero, lambda acc, span: acc + span["end"] - span["start"]
        ),
    }
