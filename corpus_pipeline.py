"""From raw documents to token ids: language filter, near-duplicate removal, masking, mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the columns of ``docs``, which must include ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
Extra columns pass through unchanged regardless of name; only the last stage overwrites columns that collide with
its output columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.llm.bpe import encode
from fraudsieve.llm.expressions import valid_utf8_or_empty
from fraudsieve.llm.frames import materialize
from fraudsieve.llm.language import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from fraudsieve.llm.mixing import apply_mix
from fraudsieve.llm.pii import mask_personal_data
from fraudsieve.llm.queries import (
    read_corpus_table,
    plan_default_mix,
    load_default_vocabulary,
)
from fraudsieve.llm.simhash import drop_near_duplicates
from fraudsieve.session import build_session
from fraudsieve.sources.scratch import new_scratch_dir
from fraudsieve.sources.storage import OwnFolders

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _preserve_columns(stage: Stage) -> Stage:
    """Make a stage return exactly its input columns, temporarily renaming extra ones so they aren't overwritten."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in DOCUMENT_COLUMNS else f"column_{i}"
            for i, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return run_stage


@_preserve_columns
def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the corpus, drop rejected, null and empty texts, and fill in missing labels."""
    accepted = identify_languages(docs, train_language_model(docs)).filter(
        "NOT rejected"
    )
    return accepted.withColumn(
        "lang", F.coalesce("lang", F.nullif("lang_pred", F.lit(UNDETERMINED)))
    )


@_preserve_columns
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


@_preserve_columns
def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for masked rows. Other rows are unchanged."""
    n_chars = F.when(F.size("pii_spans") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return mask_personal_data(docs).withColumn("n_chars", n_chars)


@_preserve_columns
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the default source mix in training order.

    Upsampled documents keep their ids; documents without words are excluded.
    """
    return apply_mix(docs, plan_default_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; ``lossless`` is true if the ids decode back to the text."""
    encoded = encode(docs, load_default_vocabulary(), round_trip=True)
    return encoded.withColumn(
        "lossless", F.col("decoded") == valid_utf8_or_empty("text")
    ).drop("text", "decoded")


STAGES: list[tuple[str, Stage]] = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_identifiers),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    owned_dirs = OwnFolders(spark)
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        stage_dir = owned_dirs.claim(new_scratch_dir(spark, name))
        docs = materialize(stage(spark, docs, sf_dir), stage_dir)
        owned_dirs.remove_all_but({stage_dir})
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the token ids, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
