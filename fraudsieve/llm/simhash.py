"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures.

When split into ``d // 2 + 1`` segments, two fingerprints within Hamming distance ``d`` have a segment that
differs in at most one bit. Each segment is therefore indexed once per choice of wildcard bit. Fingerprints
that share a signature bucket are joined and verified. Identical fingerprints are deduplicated first.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions.names import unique_column_name
from fraudsieve.llm.batches import use_small_batches, values
from fraudsieve.llm.components import connected_components
from fraudsieve.llm.expressions import text_or_empty
from fraudsieve.llm.frames import deduplicate_by_key, row_key, materialize
from fraudsieve.operators.joins import join_lookup, salted_join
from fraudsieve.sources.scratch import work_folder

SEED = 42
MAX_DISTANCE = 4

# Buckets with more fingerprints than this skip the pairwise self-join.
CROWD = 16

_BITS = 64
_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, counting duplicates. A text shorter than ``shingle_words`` words
    is treated as one shingle, and a text with no words has fingerprint zero.
    """

    def hash_text(raw: bytes) -> bytes:
        words = raw.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
        bit_counts = np.zeros(_BITS, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, _BITS)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(batch)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, values(texts))), np.int64)
        )

    return simhash(text.cast("binary"))


def _bit_patterns_sql(patterns: Iterable[int]) -> str:
    """Format unsigned 64-bit integers as a SQL array of signed BIGINT literals."""
    return (
        f"array({', '.join(f'{bits - (bits >> 63 << _BITS)}L' for bits in patterns)})"
    )


def _explode_wildcard_signatures(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Return one row per fingerprint and ``wildcard`` bit; ``signature`` is the segment with that bit masked out."""
    num_segments = max_distance // 2 + 1
    masks = (
        (1 << end) - (1 << start) - (1 << wildcard)
        for start, end in pairwise(
            _BITS * i // num_segments for i in range(num_segments + 1)
        )
        for wildcard in range(start, end)
    )
    # Repartition before the 64x explode, or the few input partitions would become far too large.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    exploded = repartitioned.selectExpr(
        "fingerprint", f"posexplode({_bit_patterns_sql(masks)}) AS (wildcard, kept)"
    )
    return exploded.selectExpr(
        "wildcard", "fingerprint & kept AS signature", "fingerprint"
    )


def _link_dense_buckets(
    fingerprints: DataFrame, max_distance: int, scratch_dir: str
) -> DataFrame:
    """Build a linear number of edges that give the same connected components as all near-duplicate pairs.

    Two fingerprints are within ``max_distance`` if and only if some bit pattern is within half that distance
    of both, rounded down for one and up for the other. Among fingerprints sharing a pattern, any within the
    rounded-down radius is a near duplicate of all the others, so a star graph around it is sufficient.
    """
    distances = range((max_distance + 1) // 2 + 1)
    flip_masks = (
        sum(1 << bit for bit in bits)
        for count in distances
        for bits in combinations(range(_BITS), count)
    )
    exploded = fingerprints.selectExpr(
        "fingerprint AS b", f"explode({_bit_patterns_sql(flip_masks)}) AS flip"
    )
    patterns = exploded.selectExpr(
        "b ^ flip AS pattern", "b", f"bit_count(flip) <= {max_distance // 2} AS nearer"
    )
    hubs = patterns.groupBy("pattern").agg(
        F.expr("min(b) FILTER (WHERE nearer) AS a"), F.count("*").alias("members")
    )
    hubs = materialize(hubs.filter("members > 1 AND a IS NOT NULL"), scratch_dir)
    return salted_join(patterns, hubs, ["pattern"], "b", counted_in="members").select(
        "a", "b"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, scratch_dir: str
) -> DataFrame:
    """Return verified edges (``a``, ``b``) that connect all distinct fingerprints within ``max_distance`` bits."""
    join_keys = ["wildcard", "signature"]
    signatures = _explode_wildcard_signatures(fingerprints, max_distance)
    buckets = materialize(
        signatures.groupBy(*join_keys)
        .agg(F.count("*").alias("members"))
        .filter("members > 1"),
        scratch_dir,
    )
    members = materialize(
        salted_join(
            signatures, buckets, join_keys, "fingerprint", counted_in="members"
        ),
        scratch_dir,
    )

    sparse = members.filter(F.col("members") <= CROWD).select(*join_keys, "fingerprint")
    pairs = (
        sparse.toDF(*join_keys, "a")
        .join(sparse.toDF(*join_keys, "b"), join_keys)
        .filter("a < b")
        .select("a", "b")
    )
    dense = members.filter(F.col("members") > CROWD).select("fingerprint").distinct()
    candidates = pairs.union(_link_dense_buckets(dense, max_distance, scratch_dir))
    return candidates.filter(f"bit_count(a ^ b) <= {max_distance}")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, plus ``first``, the key of its group's canonical row."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be at least 1, and max_distance from 0 to {MAX_DISTANCE}"
        )
    use_small_batches(docs.sparkSession)
    text = text_or_empty(text_col)
    rows = materialize(
        docs.select(row_key(id_col, text), fingerprint(text, shingle_words)).toDF(
            "key", "fingerprint"
        )
    )
    sort_key = F.struct(F.col("key.id").isNull().alias("no_id"), "key")
    with work_folder(docs.sparkSession, "simhash") as scratch_dir:
        fingerprints = rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
        fingerprints = materialize(fingerprints, scratch_dir)
        roots = connected_components(
            find_near_duplicate_edges(fingerprints, max_distance, scratch_dir),
            scratch_dir,
        ).toDF("fingerprint", "root")
        members = fingerprints.join(roots, "fingerprint", "left").filter(
            "copies > 1 OR root IS NOT NULL"
        )
        members = materialize(
            members.withColumn("root", F.coalesce("root", "fingerprint")), scratch_dir
        )
        canonical_keys = materialize(
            members.groupBy("root").agg(F.min("first")["key"].alias("first")),
            scratch_dir,
        )
        groups = join_lookup(
            members.select("fingerprint", "root"),
            canonical_keys,
            ["root"],
            "fingerprint",
        )
        groups = materialize(groups.drop("root"))
    return join_lookup(rows, groups, ["fingerprint"], "key", "left").withColumn(
        "first", F.coalesce("first", "key")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and grouping is
    transitive. Null, empty and blank texts have fingerprint zero and are matched like any other.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return grouped.select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each :func:`near_duplicate_groups` group, keeping exactly one unmodified row with the smallest id."""
    key_col = unique_column_name("_key", docs)
    grouped = _assign_duplicate_groups(
        docs, shingle_words, max_distance, id_col, text_col
    )
    duplicate_keys = (
        grouped.filter("key != first").select(F.col("key").alias(key_col)).distinct()
    )
    unique_docs = deduplicate_by_key(
        docs.withColumn(key_col, row_key(id_col, text_or_empty(text_col))), key_col
    )
    return unique_docs.join(duplicate_keys, key_col, "left_anti").drop(key_col)
