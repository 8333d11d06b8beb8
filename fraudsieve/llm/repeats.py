"""Exact substring deduplication using run-length indexes over content-defined shards.

A suffix array of the whole corpus would not fit on one machine, so the work is partitioned. A *window* is
a substring of the minimum repeat length, and its *anchor* is its minimizer: the fixed-length substring with
the lowest hash. Equal windows have equal anchors, so only data sharing an anchor must be indexed together.

1. Split texts into *chunks*, each covering consecutive windows with the same anchor.
2. Drop chunks whose anchor occurs only once, since they can't contain a repeat. Deduplicate the rest by
   anchor and 64-bit digest, keeping counts, so a passage with millions of copies is fetched and sorted once.
3. Build a :class:`RunIndex` for each batch of anchors, stream its matching statistics, and record the long
   matches. A skewed anchor with too many distinct chunks for one index, such as a line of boilerplate,
   is processed recursively with longer anchors, up to the window length.
4. Join the matched spans back to every occurrence of each chunk and merge them per document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudsieve.llm.batches import batch_by_size, rows, use_small_batches, values
from fraudsieve.llm.expressions import let, record, text_or_empty
from fraudsieve.llm.frames import row_key, materialize, with_spans
from fraudsieve.llm.run_index import RunIndex, sliding_uint64
from fraudsieve.operators.joins import salted_join
from fraudsieve.sources.scratch import work_folder

MIN_WINDOW, MAX_WINDOW = 8, 10_000

# Maximum total bytes of distinct chunks that one anchor may contribute to an index.
ANCHOR_BYTES = 2**20

# Approximate batch sizes for indexing and hashing, chosen to keep the working arrays in the CPU cache.
_INDEX_BYTES, _HASH_BYTES = 2**17, 2**15

_POSITION_BITS = 17
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# (row index within the batch, byte offset into the text, bytes starting at that offset)
Segment = tuple[int, int, bytes]


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    hashes = sliding_uint64(data)[: len(data) - 7] * _ODD_MULTIPLIER
    width = 8
    while width < length:
        step = min(width, length - width)
        hashes ^= hashes >> 29
        hashes = (hashes[:-step] * _ODD_MULTIPLIER + hashes[step:]) * _ODD_MULTIPLIER
        width += step
    return hashes


def _chunk_segments(
    segments: Sequence[Segment], window: int, anchor_bytes: int
) -> np.ndarray:
    """Split segments into chunks, returning (row index, start, length, anchor, digest) for each chunk."""
    row_indices, offsets, texts = zip(*segments)
    data = b"".join(texts)
    hashes = _substring_hashes(data, anchor_bytes)
    # Pack the position into the low bits so each window's minimum also gives its location; ties go to the leftmost.
    minima = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = anchor_bytes
    while width < window:
        step = min(width - anchor_bytes + 1, window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step

    ends = np.cumsum([len(text) for text in texts])
    starts = np.append(0, ends[:-1])
    stops = ends - window + 1
    boundaries = np.sort(
        np.concatenate([np.flatnonzero(minima[1:] != minima[:-1]) + 1, starts, stops])
    )
    start, stop = boundaries[:-1], boundaries[1:]
    segment_idx = ends.searchsorted(start, "right")
    is_valid = (start < stop) & (start < stops[segment_idx])
    segment_idx, start, end = (
        segment_idx[is_valid],
        start[is_valid],
        stop[is_valid] + window - 1,
    )
    digests = np.array(
        [
            xxhash.xxh3_64_intdigest(data[a:b])
            for a, b in zip(start.tolist(), end.tolist())
        ],
        np.uint64,
    )
    anchors = hashes[minima[start] & ((1 << _POSITION_BITS) - 1)]
    locations = (
        np.take(row_indices, segment_idx),
        (offsets - starts)[segment_idx] + start,
        end - start,
    )
    return np.column_stack([*locations, anchors.view(np.int64), digests.view(np.int64)])


def _occurrences(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return the location, anchor and digest of every chunk in ``texts``, without the chunk bytes."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = (
                (row_idx, offset, data[offset : offset + _HASH_BYTES + window - 1])
                for row_idx, data in enumerate(values(batch["data"]))
                for offset in range(0, len(data) - window + 1, _HASH_BYTES)
            )
            groups = batch_by_size(
                segments, _HASH_BYTES, lambda segment: len(segment[2])
            )
            for chunks in batch_by_size(
                (_chunk_segments(group, window, anchor_bytes) for group in groups),
                20_000,
            ):
                row_idx, start, length, anchor, digest = np.concatenate(chunks).T
                source_cols = {
                    name: batch[name].take(row_idx) for name in ("key", "copies")
                }
                location_cols = {
                    "start": start.astype(np.int32),
                    "length": length.astype(np.int32),
                }
                yield pa.record_batch(
                    {**source_cols, **location_cols, "anchor": anchor, "digest": digest}
                )

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        chunk_batches,
        f"key {key_type}, copies bigint, start int, length int, anchor bigint, digest bigint",
    )


def _deduplicate_chunks(
    texts: DataFrame, candidates: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return each distinct candidate chunk with its ``data``, ``copies`` and its anchor's total bytes (``load``)."""
    count_aggs = F.sum("copies").alias("copies"), F.count("*").alias("places")
    first_location = F.min(F.struct("key", "start", "length")).alias("at")
    counts = materialize(
        candidates.groupBy("anchor", "digest").agg(*count_aggs, first_location),
        scratch_dir,
    )
    anchor_stats = counts.groupBy("anchor").agg(
        F.sum("at.length").alias("load"), F.count("*").alias("pieces")
    )
    chunks = salted_join(
        counts,
        materialize(anchor_stats, scratch_dir),
        ["anchor"],
        "digest",
        counted_in="pieces",
    )
    fields = F.struct(
        "at.start", "at.length", "anchor", "digest", "copies", "places", "load"
    )
    by_text = chunks.groupBy(F.col("at.key").alias("key")).agg(
        F.sort_array(F.collect_list(fields)).alias("wanted")
    )

    def extract_chunks(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda c: c.withField("data", F.substring(data, c.start + 1, c.length)),
        )

    joined = texts.select("key", "data").dropDuplicates(["key"]).join(by_text, "key")
    return materialize(
        joined.select(F.inline(let(F.col("data"), extract_chunks))).drop(
            "start", "length"
        ),
        scratch_dir,
    )


def _find_long_matches(pieces: DataFrame, window: int) -> DataFrame:
    """Index the chunks in ``pieces``, grouped by anchor, and return the ``spans`` of those with a repeated window."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_groups = (
            list(group) for _, group in groupby(rows(batches), itemgetter(0))
        )
        for shard in batch_by_size(
            anchor_groups,
            _INDEX_BYTES,
            lambda group: sum(len(chunk[-1]) for chunk in group),
        ):
            *key, copies, data = zip(*(chunk for group in shard for chunk in group))
            index = RunIndex(data, copies)
            edges = np.flatnonzero(
                np.diff(index.matching_statistics() >= window, prepend=False)
            )
            chunk_idx = index.starts.searchsorted(edges[::2], "right") - 1
            bounds = (
                edges[::2] - index.starts[chunk_idx],
                edges[1::2] - index.starts[chunk_idx] + window - 1,
            )
            spans = pa.StructArray.from_arrays(
                [bound.astype(np.int32) for bound in bounds], ["start", "end"]
            )
            matched, offsets = np.unique(chunk_idx, return_index=True)
            keys = pa.StructArray.from_arrays(
                list(np.array(key, np.int64)[:, matched]),
                ["anchor", "digest", "places"],
            )
            span_lists = pa.ListArray.from_arrays(
                np.append(offsets, len(chunk_idx)).astype(np.int32), spans
            )
            yield pa.record_batch({"key": keys, "spans": span_lists})

    partitioned = pieces.select(
        "anchor", "digest", "places", "copies", "data"
    ).repartition("anchor")
    return partitioned.sortWithinPartitions("anchor").mapInArrow(
        find_matches,
        "key struct<anchor: bigint, digest: bigint, places: bigint>, spans array<struct<start: int, end: int>>",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per key."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    last_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Deduplicate first: duplicate rows share a key and would all land in the same window partition.
    starts = spans.distinct().select(
        "key", "start", prev_max_end.alias("reach"), last_end.alias("last_end")
    )
    starts = starts.filter("reach IS NULL OR start > reach").groupBy("key", "last_end")
    starts_by_key = starts.agg(
        F.sort_array(F.collect_list(F.struct("start", "reach"))).alias("openings")
    )

    def build_span(entry: Column, i: Column) -> Column:
        return record(
            start=entry.start,
            end=F.coalesce(F.get("openings", i + 1).reach, "last_end"),
        )

    return starts_by_key.select(
        "key", F.transform("openings", build_span).alias("spans")
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], scratch_dir: str
) -> DataFrame:
    """Return ``key`` and ``spans`` for the ``texts`` (``key``, ``data``, ``copies``) containing a repeated window."""
    anchor_bytes, *remaining_sizes = anchor_sizes
    with work_folder(texts.sparkSession, "anchors") as temp_dir:
        occurrences = materialize(_occurrences(texts, window, anchor_bytes), temp_dir)
        counts = occurrences.groupBy("anchor").agg(
            F.count("*").alias("places"), F.max("copies").alias("most")
        )
        shared_anchors = materialize(
            counts.filter("places > 1 OR most > 1").drop("most"), temp_dir
        )
        candidates = salted_join(
            occurrences,
            shared_anchors,
            ["anchor"],
            F.spark_partition_id(),
            counted_in="places",
        )
        candidates = materialize(candidates.drop("places"), scratch_dir)

    chunks = _deduplicate_chunks(texts, candidates, scratch_dir)
    skewed_chunks = chunks.filter(F.col("load") > ANCHOR_BYTES)
    if remaining_sizes and not skewed_chunks.isEmpty():
        skewed_texts = skewed_chunks.select(
            F.struct("anchor", "digest", "places").alias("key"), "data", "copies"
        )
        matches = _find_long_matches(
            chunks.filter(F.col("load") <= ANCHOR_BYTES), window
        )
        matches = matches.union(
            _find_repeated_spans(skewed_texts, window, remaining_sizes, scratch_dir)
        )
    else:
        matches = _find_long_matches(chunks, window)

    matches = materialize(matches.select("key.*", "spans"), scratch_dir)
    joined = salted_join(
        candidates,
        matches,
        ["anchor", "digest"],
        F.spark_partition_id(),
        counted_in="places",
    )
    spans = joined.select(
        "key", F.col("start").alias("offset"), F.explode("spans").alias("span")
    )
    return _merge_spans(
        spans.selectExpr(
            "key", "offset + span.start AS start", "offset + span.end AS end"
        )
    )


def remove_spans(raw: Column, spans: Column) -> Column:
    """Return the bytes of ``raw`` outside ``spans``, which must be sorted and disjoint."""

    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    return let(raw, concat_gaps)


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``repeated_spans``, the maximal (``start``, ``end``) ranges of repeated UTF-8 bytes, and ``kept``, the rest.

    A byte is repeated if it is part of a ``min_bytes``-byte substring that also occurs at another position, in
    any row, including overlapping occurrences. All occurrences are removed, so duplicate rows lose their entire
    text if it is long enough. Matches never cross rows. Null, empty or shorter texts have no spans and are kept
    in full. ``kept`` is binary because a span may begin or end inside a multi-byte character.
    """
    if not MIN_WINDOW <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from {MIN_WINDOW} to {MAX_WINDOW}")
    use_small_batches(docs.sparkSession)
    raw = text_or_empty(text_col).cast("binary")
    key = row_key(id_col, raw)
    texts = docs.select(
        key.alias("key"), raw.alias("data"), F.lit(1).cast("bigint").alias("copies")
    )
    anchor_sizes = sorted(
        {max(MIN_WINDOW, min_bytes * percent // 100) for percent in (32, 84, 100)}
    )
    with work_folder(docs.sparkSession, "repeats") as scratch_dir:
        spans = materialize(
            _find_repeated_spans(texts, min_bytes, anchor_sizes, scratch_dir)
        )
    docs_with_spans = with_spans(docs, key, spans, "repeated_spans")
    return docs_with_spans.withColumn(
        "kept", remove_spans(raw, F.col("repeated_spans"))
    )
