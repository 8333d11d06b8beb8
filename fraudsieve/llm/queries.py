"""Corpus operators exposed as queries over a data directory, each returning a compact report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.llm.bpe import Vocabulary, encode, load_vocabulary
from fraudsieve.llm.expressions import text_or_empty
from fraudsieve.llm.frames import materialize
from fraudsieve.llm.language import identify_languages, train_language_model
from fraudsieve.llm.mixing import MixPlan, plan_mix
from fraudsieve.llm.neighbours import nearest_neighbours
from fraudsieve.llm.pii import SEED_KINDS, find_personal_data
from fraudsieve.llm.repeats import remove_repeated_substrings
from fraudsieve.llm.sharding import assign_shards
from fraudsieve.llm.simhash import near_duplicate_groups
from fraudsieve.sources import storage
from fraudsieve.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"

_RECORD_HEADER_BYTES = 16
_SMALL_FILE_BYTES = 2**27

# DuckDB SQL equivalent of nearest_embeddings.
NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id != c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from the data directory, repartitioning a single small file so it uses all cores, not one task."""
    path = table_path(spark, data_dir, name)
    if (
        storage.is_file(spark, path)
        and next(storage.list_files(spark, path)).size < _SMALL_FILE_BYTES
    ):
        return spark.read.parquet(path).repartition(
            spark.sparkContext.defaultParallelism
        )
    return spark.read.parquet(path)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix 1.5 times the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs each."""
    return plan_mix(docs, weights=(3, 1, 2), total_share=1.5, max_epochs=2)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of its ids and decoded text."""
    encoded = encode(
        read_corpus_table(spark, data_dir),
        load_default_vocabulary(tokenizer_dir),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails, IP addresses, cards and phones per document, and list all PII spans, including discovered ids."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span.kind.isin(*kinds))

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("pii_spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, with its source's size and target."""
    documents = plan_default_mix(read_corpus_table(spark, data_dir)).documents
    return documents.select(
        F.col("key.id").alias("doc_id"), "size", "source_size", "target", "taken"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes, reporting bytes removed and the remainder's digest per document."""
    num_bytes = F.octet_length(text_or_empty("text")).cast("bigint")
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("repeated_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier with a 25% holdout, then predict the language of every document."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one, using the text hash as the shard key."""
    text = text_or_empty("text")
    doc_stats = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + _RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
    )
    return assign_shards(materialize(doc_stats), "content", shards=40).select(
        *("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
