"""URL filtering: explicit rules first, with a logistic regression fallback for URLs that match no rule.

The model's features are hashed character n-grams of the host and the path. Parsing, features, gradients and
scoring are all SQL expressions, and classifying a table of pages requires no shuffle.
"""

from __future__ import annotations

import json
import string
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudsieve.functions.barrier import with_pushdown_barrier
from fraudsieve.functions.names import named
from fraudsieve.llm.expressions import let, record, text_or_empty
from fraudsieve.llm.frames import with_struct_fields
from fraudsieve.session import cached
from fraudsieve.sources import storage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """Allow or block a host and all its subdomains, where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://``, up to ``/``, ``?``, ``#`` or the end, lowercasing ASCII letters."""
    return _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def _hash_ngram_features(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of a URL's n-grams. Host and path n-grams are hashed as separate features."""

    def hash_ngrams(part: str, chars: Column, size: int) -> Column:
        def hash_ngram_at(_: Column, start: Column) -> Column:
            ngram = (F.get(chars, start + offset) for offset in range(size))
            return F.pmod(F.hash(F.lit(f"{part}{size}"), *ngram), F.lit(buckets))

        return F.transform(chars, hash_ngram_at)

    def hash_url_part(part: str, text: Column) -> Column:
        padded_chars = F.split(F.concat(F.lit("^"), text, F.lit("$")), "")
        return let(
            padded_chars,
            lambda chars: F.concat(
                *(hash_ngrams(part, chars, size) for size in _NGRAM_SIZES)
            ),
        )

    return F.array_distinct(
        F.concat(hash_url_part("host", host), hash_url_part("path", path))
    )


def _to_array_literal(weights: Sequence[float]) -> Column:
    return F.from_json(F.lit(json.dumps(list(weights))), "array<double>")


def _compute_loss_and_gradient(
    terms: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the log loss and its gradient. ``terms`` has a ``label`` and ``value`` per ``example`` and bucket."""
    # Passing the weights as data keeps them out of the plan string, which Spark retains for every step.
    weights_row = terms.sparkSession.sql("VALUES (0)").select(
        _to_array_literal(weights.tolist()).alias("weights")
    )
    weights_df = weights_row.select(
        F.posexplode_outer("weights").alias("bucket", "weight")
    )
    log_odds = F.sum(F.col("weight") * F.col("value")).over(
        Window.partitionBy("example")
    )
    scored = terms.join(F.broadcast(weights_df), "bucket").withColumn(
        "log_odds", log_odds
    )
    bucket_sums = scored.groupBy("bucket").agg(
        F.expr("sum(value * (1 / (1 + exp(-log_odds)) - label))"),
        F.expr(
            "sum(greatest(log_odds, 0) + log1p(exp(-abs(log_odds))) - label * log_odds)"
        ),
    )
    gradient, losses = np.zeros((2, len(weights)))
    for bucket, derivative, loss in bucket_sums.collect():
        gradient[bucket], losses[bucket] = derivative, loss
    # The last bucket is the intercept. It occurs once per example, so its loss is the total loss.
    return losses[-1], gradient


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, steps: int
) -> np.ndarray:
    """Run L-BFGS from zero, with one evaluation per step. Halve the step size if the objective does not decrease."""
    point = np.zeros(size)
    step_size = 1.0
    history = deque(maxlen=10)
    loss, gradient = objective(point)
    for _ in range(steps):
        if gradient @ gradient < 1e-12:
            break
        direction, alphas = -gradient, []
        for point_delta, grad_delta in reversed(history):
            alphas.append(point_delta @ direction / (point_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            point_delta, grad_delta = history[-1]
            direction *= point_delta @ grad_delta / (grad_delta @ grad_delta)
        for point_delta, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (point_delta @ grad_delta)
            ) * point_delta
        trial_loss, trial_gradient = objective(point + step_size * direction)
        if trial_loss < loss:
            history.append((step_size * direction, trial_gradient - gradient))
            point = point + step_size * direction
            loss = trial_loss
            gradient = trial_gradient
            step_size = 1.0
        else:
            step_size /= 2
    return point


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per n-gram bucket, followed by the intercept."""

    weights: tuple[float, ...]

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked, using its L2-normalized feature vector."""
        weights_array = _to_array_literal(self.weights)
        intercept = self.weights[-1]

        def compute_log_odds(features: Column) -> Column:
            total = F.aggregate(
                features, F.lit(0.0), lambda acc, bucket: acc + weights_array[bucket]
            )
            return total / F.sqrt(F.size(features)) + intercept

        return 1 / (
            1
            + F.exp(
                -let(
                    _hash_ngram_features(host, path, len(self.weights) - 1),
                    compute_log_odds,
                )
            )
        )


def train_url_model(
    labelled: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    buckets: int = 2**15,
    penalty: float = 1e-5,
    steps: int = 25,
    max_examples: int = 50_000,
) -> UrlModel:
    """Train on URLs labelled true or 1 (block) and false or 0 (allow), by minimizing the L2-regularized log loss.

    Rows with a null URL or label are dropped, and the rest are deduplicated. At most ``max_examples``
    rows are used, sampled by hash. With no training rows, every probability is 0.5.
    """
    pairs = labelled.select(
        named(url_col).alias("url"), named(label_col).cast("double").alias("label")
    )
    sampled = (
        pairs.dropna()
        .distinct()
        .orderBy(F.xxhash64("url"), "url", "label")
        .limit(max_examples)
    )
    features = _hash_ngram_features(
        extract_host(F.col("url")), extract_path(F.col("url")), buckets
    )
    examples = sampled.select(
        F.monotonically_increasing_id().alias("example"),
        "label",
        features.alias("features"),
    )
    terms = examples.withColumn("value", 1 / F.sqrt(F.size("features"))).select(
        "example",
        "label",
        "value",
        F.explode(F.array_append("features", buckets)).alias("bucket"),
    )
    with cached(
        terms.withColumn("value", F.expr(f"if(bucket = {buckets}, 1, value)"))
    ) as terms:
        num_examples = max(1, terms.filter(F.col("bucket") == buckets).count())

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            # The number of examples is capped, so coalesce to one partition to avoid a shuffle at each step.
            loss, gradient = _compute_loss_and_gradient(terms.coalesce(1), weights)
            return (
                loss / num_examples + penalty / 2 * (weights @ weights),
                gradient / num_examples + penalty * weights,
            )

        return UrlModel(
            tuple(_minimize(objective, buckets + 1, steps).round(4).tolist())
        )


def save_url_model(spark: SparkSession, model: UrlModel, path: str) -> None:
    """Write a model as a JSON file, so that later crawls are classified identically."""
    storage.write_json(spark, path, model.weights)


def load_url_model(spark: SparkSession, path: str) -> UrlModel:
    """Load a model written by :func:`save_url_model`."""
    return UrlModel(tuple(storage.read_json(spark, storage.require_path(spark, path))))


def _match_longest_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    def apply_rule(rule: UrlRule) -> Column:
        matches = F.concat(F.lit("."), host).endswith(
            _lower_ascii(F.lit(f".{rule.host}"))
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            record(rule=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)),
        )

    by_priority = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict == ALLOW,
            -len(rule.host),
        ),
    )
    return F.coalesce(
        *map(apply_rule, by_priority),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` or null, ``verdict`` and the model's ``block_probability``.

    The matching rule with the longest combined host and path takes precedence, and block rules win ties. If no rule
    matches, a URL is blocked when its probability exceeds ``threshold``. A URL that is null or has no ``://`` is
    classified with an empty host and path.
    """
    url = text_or_empty(url_col)
    host = F.col("host")
    path = F.col("path")
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    with_rules = with_struct_fields(parsed, _match_longest_rule(host, path, rules))
    scored = with_rules.withColumn(
        "block_probability", with_pushdown_barrier(model.block_probability(host, path))
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))
