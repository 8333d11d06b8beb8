"""Edge-case fixtures that all corpus operators must handle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fraudsieve.session import create_small_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents, with extra columns whose names conflict with the operators' helper columns."""
    docs = create_small_df(spark, edge_case_rows(), DOCUMENTS_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    return with_conflicting_columns(docs).coalesce(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    """Empty DataFrame with the same schema as ``odd_docs``."""
    return odd_docs.filter("doc_id = 1000")
