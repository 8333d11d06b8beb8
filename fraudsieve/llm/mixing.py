"""Mixing sources to target weights with a low-discrepancy schedule, using DataFrame operations.

Each source's documents are reshuffled every epoch, concatenated and split into blocks of equal word
count. The mix is a sequence of slots. Golden-ratio points, mapped through the sources' cumulative
weights, assign each slot to a source, and a source's n-th slot takes its n-th block. Any contiguous range
of slots therefore has nearly the target proportions, which random sampling reaches only in the long run.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions.names import named, unique_column_name
from fraudsieve.llm.expressions import record, text_or_empty
from fraudsieve.llm.frames import deduplicate_by_key, row_key, materialize
from fraudsieve.operators.joins import join_lookup, salted_join
from fraudsieve.operators.ordering import with_running_aggregates

# Either a mapping by source name, where missing sources get weight 0, or a sequence that is cycled over
# the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_GOLDEN_RATIO = (1 + math.sqrt(5)) / 2

# Number of equal-width bins used to turn the range join of points to sources into an equi-join.
_CELLS = 2**16

# Skew threshold: a row with more occurrences than this, such as a frequent duplicate, is replicated by several tasks.
CROWD = 1000


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. It holds no text, and its tables join on ``source_no``.

    ``sources`` has each ``source`` with its ``source_size``, ``weight`` and ``target``, all sizes in words.
    ``documents`` has every input row's ``key`` (with its ``id``), ``size``, ``source_size``, ``target`` and ``taken``.
    ``pieces`` lists the contents of each ``slot``: at offset ``place``, ``words`` words of the document ``key``
    starting at ``first_word``, in the given ``epoch``.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def _source_weight(weights: Weights) -> Column:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError(
            "There must be at least one weight, and each must be finite and not negative"
        )
    if isinstance(weights, Mapping):
        by_name = (
            F.when(F.col("source.name").eqNullSafe(name), weight)
            for name, weight in zip(weights, values)
        )
        return F.coalesce(*by_name, F.lit(0.0))
    return F.lit(values)[((F.col("source_no") - 1) % len(values)).cast("int")]


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, total_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count: its weight times a common scale factor, limited to its cap.

    Sources reach their caps in order of cap / weight. For any source, assuming that all earlier ones are
    capped gives a scale factor that is either exact or too low, so the maximum is the correct one.
    """
    sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumns(
        {"one": F.lit(1), "unnamed": F.col("source.name").isNull()}
    )
    numbered = with_running_aggregates(
        sizes, [], ["unnamed", "source.name"], sums={"source_no": "one"}
    ).drop("one", "unnamed")
    sources = materialize(
        numbered.withColumns(
            {"weight": weight, "cap": F.col("source_size") * float(max_epochs)}
        )
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    active_sources = sources.filter("weight > 0").withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    cumulative = with_running_aggregates(
        active_sources,
        [],
        ["full_at", "source_no"],
        sums={"caps": "cap", "weights": "weight"},
    )
    remaining_words = total_share * (total_words or 0) - (F.col("caps") - F.col("cap"))
    remaining_weight = F.greatest(
        (total_weight or 0) - (F.col("weights") - F.col("weight")), F.col("weight")
    )
    scale = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(F.col("cap"), F.col("weight") * scale)
    ).drop("cap")


def build_source_schedule(block_counts: DataFrame) -> DataFrame:
    """Assign 0-based slots to sources (``source_no``, ``blocks``), returning ``slot``, ``source_no`` and ``block``.

    Slot j gets the point ``j * step mod n``, with ``n / step`` as close to the golden ratio as coprime numbers
    allow. Each of the n points then occurs once, so every source gets exactly as many slots as it has blocks.
    """
    spans = materialize(
        with_running_aggregates(
            block_counts.filter("blocks > 0"), [], ["source_no"], sums={"end": "blocks"}
        )
    )
    num_slots = spans.agg(F.max("end")).first()[0] or 0
    modulus = max(num_slots, 1)
    step = next(
        step
        for step in count(round(num_slots / _GOLDEN_RATIO))
        if math.gcd(step, modulus) == 1
    )
    bin_width = math.ceil(modulus / _CELLS)

    points = block_counts.sparkSession.range(num_slots).selectExpr(
        "id AS slot",
        f"CAST(CAST(id AS DECIMAL(19)) * {step} % {modulus} AS BIGINT) AS point",
    )
    bins = spans.selectExpr(
        "*",
        f"explode(sequence((end - blocks) DIV {bin_width}, (end - 1) DIV {bin_width})) AS cell",
    )
    assigned = points.withColumn("cell", F.expr(f"point DIV {bin_width}")).join(
        bins, "cell"
    )
    assigned = assigned.filter("end - blocks <= point AND point < end").select(
        "slot", "source_no", F.lit(1).alias("one")
    )
    ranked = with_running_aggregates(
        assigned, ["source_no"], ["slot"], sums={"rank": "one"}
    )
    return ranked.selectExpr("slot", "source_no", "rank - 1 AS block")


def _split_into_blocks(
    source_docs: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its ``quota``, and split documents at block boundaries."""
    doc_epochs = source_docs.filter("size > 0 AND quota > 0").selectExpr(
        *("source_no", "quota", "row_no", "key", "size"),
        "explode(sequence(0, int((quota - 1) DIV source_size))) AS epoch",
    )
    shuffled = doc_epochs.withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "key"))
    with_offsets = with_running_aggregates(
        shuffled, ["source_no"], ["epoch", "draw", "row_no"], sums={"end": "size"}
    )
    in_quota = with_offsets.selectExpr(
        "*", "end - size AS start", "least(end, quota) AS stop"
    ).filter("start < stop")
    pieces = in_quota.selectExpr(
        "*",
        f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words})) AS block",
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(F.col("start"), block_start)
    return pieces.select(
        *("source_no", "block", "row_no", "key", "size", "epoch"),
        (piece_start - block_start).alias("place"),
        (piece_start - F.col("start")).alias("first_word"),
        (F.least(F.col("stop"), block_start + block_words) - piece_start).alias(
            "words"
        ),
    )


def _key(id_col: str, text_col: str, source_col: str) -> Column:
    return row_key(id_col, text_or_empty(text_col), named(source_col))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, allocated to sources by weight.

    No source or document is used more than ``max_epochs`` times; any shortfall is redistributed to the other
    sources by weight. Every source gets its target to the nearest word, so its last block may be partial
    and its last document truncated. The plan depends on the rows and the seed, not on partitioning.

    Null is treated as a separate source. Null, empty and blank texts have size 0 and fill no slot. Duplicate
    rows count as separate documents.
    """
    if total_share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "total_share must not be negative, and max_epochs and block_words must be at least 1"
        )
    weight = _source_weight(weights)
    doc_sizes = materialize(
        docs.select(
            _key(id_col, text_col, source_col).alias("key"),
            # Wrap the source in a struct to make the join key null-safe.
            record(name=named(source_col).cast("string")).alias("source"),
            F.regexp_count(text_or_empty(text_col), F.lit(_WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    sources = _compute_source_targets(
        doc_sizes, weight, total_share, max_epochs
    ).withColumn("quota", F.round("target").cast("bigint"))
    source_docs = join_lookup(doc_sizes, sources, ["source"], "row_no")
    block_counts = sources.selectExpr(
        "source_no", f"(quota + {block_words - 1}) DIV {block_words} AS blocks"
    )
    pieces = _split_into_blocks(source_docs, block_words, seed).join(
        build_source_schedule(block_counts), ["source_no", "block"]
    )
    words_taken = pieces.groupBy("row_no").agg(F.sum("words").alias("taken"))
    return MixPlan(
        sources.select(
            "source_no",
            F.col("source.name").alias("source"),
            "source_size",
            "weight",
            "target",
        ),
        source_docs.join(words_taken, "row_no", "left").selectExpr(
            "key",
            "source_no",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        ),
        pieces,
    )


def _join_occurrences(
    rows: DataFrame, occurrences: DataFrame, key: str, position_col: str
) -> DataFrame:
    """Join rows with unique keys to their occurrences. Only rows with skewed keys are shuffled a second time."""
    count_col = unique_column_name("_uses", rows)
    skewed_keys = materialize(
        occurrences.groupBy(key)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > CROWD)
    )
    if skewed_keys.isEmpty():
        return rows.join(occurrences, key)
    non_skewed = join_lookup(
        occurrences, skewed_keys, [key], position_col, "left"
    ).filter(F.col(count_col).isNull())
    skewed_joined = salted_join(
        occurrences,
        materialize(rows.join(skewed_keys, key)),
        [key],
        position_col,
        counted_in=count_col,
    )
    return rows.join(non_skewed, key).unionByName(skewed_joined).drop(count_col)


def apply_mix(
    docs: DataFrame,
    mix: MixPlan,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return documents in mix order, one row per occurrence, with their starting ``slot`` and ``epoch``.

    Texts are never truncated: a document that crosses its source's target is kept if at least half of it is used.
    Duplicates by id, text and source each keep their occurrences, but all take their other columns from one row.
    """
    key = unique_column_name("_key", docs)
    position_col = unique_column_name("_use", docs)
    start = F.min(F.struct("slot", "place", "epoch"))
    occurrences = mix.pieces.groupBy("row_no", "epoch", "key", "size").agg(
        start.alias("use"), F.sum("words").alias("words")
    )
    occurrences = materialize(
        occurrences.filter("2 * words >= size").select(
            F.col("key").alias(key), F.col("use").alias(position_col)
        )
    )
    rows = deduplicate_by_key(
        docs.withColumn(key, _key(id_col, text_col, source_col)), key
    )
    ordered = _join_occurrences(rows, occurrences, key, position_col).orderBy(
        F.col(position_col).slot, F.col(position_col).place
    )
    return ordered.withColumns(
        {"slot": F.col(position_col).slot, "epoch": F.col(position_col).epoch}
    ).drop(key, position_col)
