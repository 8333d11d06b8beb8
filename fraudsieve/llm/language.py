"""Language identification with averaged subword embeddings and a linear softmax (Joulin et al., 2017).

A text's subwords are the character n-grams of its words, hashed into a fixed number of buckets. The
model is trained by stochastic gradient descent on a bounded sample; inference uses the full text.
Confidence is calibrated on a holdout set so that uncertain predictions can be rejected.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudsieve.functions.barrier import with_pushdown_barrier
from fraudsieve.functions.names import named
from fraudsieve.llm.batches import use_small_batches, values
from fraudsieve.llm.expressions import valid_utf8_or_empty
from fraudsieve.llm.frames import with_struct_fields
from fraudsieve.operators.ordering import top_n_per_group
from fraudsieve.session import create_small_df
from fraudsieve.sources import storage

UNDETERMINED = "und"

# Maximum subwords per training document, sampled from evenly spaced windows across its text.
SAMPLED_SUBWORDS = 1024

_BUCKET_BITS = 17
_DIMENSIONS = 16
_LONGEST_SUBWORD = 4
_CHARS_AT_ONCE, _STRETCH = 2**13, 64
_EMBEDDING_RATE = 20.0
_OUTPUT_RATE = 0.02
_MIN_STEPS = 4000
_HELD_BACK_EVERY, _CALIBRATION_EXCERPTS = 5, 2000
_MARK, _LETTER = 1, 2

# A training example: (language index, subword buckets).
Example = tuple[int, np.ndarray]


@cache
def _build_character_classes() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (class_by_category.get(category[0], 0) for category in categories), np.uint8
    )


def _iter_subword_buckets(text: str, char_classes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield subword hash buckets in text order, in bounded chunks. Yield nothing if the text has no letters."""
    code_points = np.frombuffer(
        f" {text.lower()}{' ' * _LONGEST_SUBWORD}".encode("utf-32-le"), "<u4"
    )
    text_classes = char_classes.take(code_points)
    if text_classes.max() < _LETTER:
        return
    # Map word separators to zero. A subword may start or end with a separator, but not span one.
    code_points = code_points * (text_classes > 0)
    for start in range(0, len(code_points) - _LONGEST_SUBWORD, _CHARS_AT_ONCE):
        chunk = code_points[start : start + _CHARS_AT_ONCE + _LONGEST_SUBWORD]
        size = len(chunk) - _LONGEST_SUBWORD
        in_word = chunk > 0
        buckets = np.empty((size, _LONGEST_SUBWORD), np.uint32)
        valid = np.empty((size, _LONGEST_SUBWORD), bool)
        hashes, interior_in_word = np.uint32(1), True
        for offset in range(_LONGEST_SUBWORD):
            hashes = (
                (hashes ^ hashes >> 15) + chunk[offset : offset + size]
            ) * np.uint32(0x9E3779B1)
            buckets[:, offset] = hashes >> (32 - _BUCKET_BITS)
            if offset < 2:
                valid[:, offset] = in_word[:size] | in_word[offset : offset + size]
            else:
                valid[:, offset] = interior_in_word = (
                    interior_in_word & in_word[offset - 1 : offset - 1 + size]
                )
        yield buckets.ravel().compress(valid.ravel())


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_excerpts(
    examples: Sequence[Example], count: int, rng: np.random.Generator
) -> Iterator[Example]:
    """Yield random excerpts, from a word or two up to a full example, so the model also learns short texts."""
    for index, length in zip(
        rng.integers(len(examples), size=count), 2 ** rng.integers(4, 11, size=count)
    ):
        language, subwords = examples[index]
        start = rng.integers(max(0, len(subwords) - length) + 1)
        yield language, subwords[start : start + length]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. It is about 8 MB regardless of the data, so it is safe to broadcast.

    The logits of a text with n subwords are scaled by ``sharpness * n / (n + half_trust)``. ``min_familiarity``
    is the minimum fraction of a text's subwords that must have been seen in training.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0
    min_familiarity: float = 0.0


def train_language_model(
    docs: DataFrame,
    max_documents: int = 8000,
    epochs: int = 3,
    seed: int = 42,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train on up to ``max_documents`` distinct labelled texts, sampled by hash with an equal quota per language.

    Rows with no label or no letters are ignored. If no rows remain, the model has no languages.
    """
    languages, examples = _sample_training_examples(
        docs, max_documents, seed, text_col, label_col
    )
    rng = np.random.default_rng(seed)
    # Initialise embeddings to zero so that subwords unseen in training contribute nothing to the logits.
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    output = (
        rng.normal(size=(_DIMENSIONS, len(languages))).astype(np.float32)
        / _DIMENSIONS**0.5
    )
    if not languages:
        return LanguageModel(languages, embeddings, output)

    holdout = [
        example
        for group in examples
        for example in group[_HELD_BACK_EVERY - 1 :: _HELD_BACK_EVERY]
    ]
    training = [
        example
        for group in examples
        for rank, example in enumerate(group, 1)
        if rank % _HELD_BACK_EVERY
    ]
    steps = max(_MIN_STEPS, epochs * len(training))
    for step, (language, subwords) in enumerate(_sample_excerpts(training, steps, rng)):
        buckets, counts = np.unique(subwords, return_counts=True)
        frequencies = (counts / len(subwords)).astype(np.float32)
        mean_embedding = frequencies @ embeddings[buckets]
        gradient = _softmax(mean_embedding @ output)
        gradient[language] -= 1
        gradient *= 1 - step / steps
        embeddings[buckets] -= np.outer(
            frequencies, _EMBEDDING_RATE * (output @ gradient)
        )
        output -= np.outer(mean_embedding, _OUTPUT_RATE * gradient)
    return _calibrate_model(
        LanguageModel(languages, embeddings, output), holdout or training, rng
    )


def _calibrate_model(
    model: LanguageModel, examples: Sequence[Example], rng: np.random.Generator
) -> LanguageModel:
    """Fit the logit scaling by log loss, and set the minimum subword coverage well below that of nearly all real text."""
    labels, excerpts = zip(*_sample_excerpts(examples, _CALIBRATION_EXCERPTS, rng))
    logits = np.array(
        [
            model.embeddings[subwords].mean(axis=0) @ model.output
            for subwords in excerpts
        ],
        np.float64,
    )
    sizes = np.array([[len(subwords)] for subwords in excerpts])
    # Label smoothing prevents overconfidence when the sample has no misclassifications (Platt, 1999).
    smoothing = 1 / (len(examples) + 2)
    targets = (1 - smoothing) * (
        np.array(labels)[:, None] == np.arange(logits.shape[1])
    ) + smoothing / logits.shape[1]

    def log_loss(scaling: tuple[float, float]) -> float:
        return -np.sum(
            targets
            * np.log(
                _softmax(logits * scaling[0] * sizes / (sizes + scaling[1])) + 1e-300
            )
        )

    sharpness, half_trust = min(
        product(np.geomspace(1 / 16, 16, 25).tolist(), (0.0, 8.0, 32.0, 128.0)),
        key=log_loss,
    )
    seen_mask = model.embeddings.any(axis=1)
    coverage = float(
        np.quantile([seen_mask[subwords].mean() for subwords in excerpts], 0.01)
    )
    return replace(
        model, sharpness=sharpness, half_trust=half_trust, min_familiarity=coverage / 2
    )


def _sample_training_examples(
    docs: DataFrame, max_documents: int, seed: int, text_col: str, label_col: str
) -> tuple[tuple[str, ...], list[list[Example]]]:
    """Return the sorted language labels and the sampled examples for each."""
    char_classes = _build_character_classes()

    def sample_subwords(text: str) -> np.ndarray:
        subwords = np.concatenate(
            [np.empty(0, np.uint32), *_iter_subword_buckets(text, char_classes)]
        ).view(np.int32)
        if len(subwords) <= SAMPLED_SUBWORDS:
            return subwords
        starts = np.linspace(
            0, len(subwords) - _STRETCH, SAMPLED_SUBWORDS // _STRETCH
        ).astype(np.int64)
        return subwords[(starts[:, None] + np.arange(_STRETCH)).ravel()]

    @F.arrow_udf("array<int>")
    def sample_subwords_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sample_subwords(text) for text in values(texts)], pa.list_(pa.int32())
        )

    labelled = docs.select(
        named(label_col).cast("string").alias("label"),
        named(text_col).cast("string").alias("text"),
    )
    labelled = labelled.filter(
        F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11) / 2.0**53
    )
    counts = (
        labelled.groupBy("label")
        .agg(F.approx_count_distinct("draw"))
        .limit(max_documents + 1)
        .collect()
    )
    if len(counts) > max_documents:
        raise ValueError(
            f"There are more than max_documents = {max_documents} languages"
        )
    quota = max_documents // max(1, len(counts))
    # Prefilter by hash, with some oversampling, so that only about as many texts as needed reach Python and the shuffle.
    fractions = [
        (label, (1.25 * quota + 20) / max(1, num_texts)) for label, num_texts in counts
    ]
    candidates = labelled.join(
        F.broadcast(
            create_small_df(docs.sparkSession, fractions, "label string, share double")
        ),
        "label",
    )
    subwords_col = with_pushdown_barrier(
        sample_subwords_udf(valid_utf8_or_empty("text"))
    ).alias("found")
    candidates = (
        candidates.filter("draw < share")
        .select("label", "draw", subwords_col)
        .filter("size(found) > 0")
    )
    sample = top_n_per_group(
        candidates.dropDuplicates(["label", "draw"]), "label", ["draw"], quota, "place"
    ).toArrow()

    labels = sample["label"].to_pylist()
    label_ids = {label: index for index, label in enumerate(sorted(set(labels)))}
    examples: list[list[Example]] = [[] for _ in label_ids]
    for row in np.argsort(sample["place"].to_numpy()).tolist():
        examples[label_ids[labels[row]]].append(
            (label_ids[labels[row]], sample["found"][row].values.to_numpy())
        )
    return tuple(label_ids), examples


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save a model to a new folder so that later batches of a corpus are classified identically."""
    seen_buckets = np.flatnonzero(model.embeddings.any(axis=1))
    rows = zip(seen_buckets.tolist(), model.embeddings[seen_buckets].tolist())
    create_small_df(spark, rows, "bucket int, embedding array<float>").write.parquet(
        f"{folder}/embeddings"
    )
    fields = {
        name: value for name, value in vars(model).items() if name != "embeddings"
    }
    storage.write_json(
        spark, f"{folder}/model.json", fields | {"output": model.output.tolist()}
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a model written by :func:`save_language_model`. Raise an error if the save was incomplete."""
    fields = storage.read_json(
        spark, storage.require_path(spark, f"{folder}/model.json")
    )
    embedding_table = spark.read.parquet(f"{folder}/embeddings").toArrow()
    vectors = embedding_table["embedding"].combine_chunks().flatten().to_numpy()
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    embeddings[embedding_table["bucket"].to_numpy()] = vectors.reshape(-1, _DIMENSIONS)
    languages = tuple(fields.pop("languages"))
    output = np.array(fields.pop("output"), np.float32)
    return LanguageModel(languages, embeddings, output, **fields)


def _predict_languages(
    model: LanguageModel, char_classes: np.ndarray, min_score: float, texts: pa.Array
) -> Iterator[tuple]:
    seen_mask = model.embeddings.any(axis=1)
    for text in values(texts):
        embedding_sum = np.zeros(_DIMENSIONS)
        num_subwords = 0
        num_seen = 0
        for subwords in _iter_subword_buckets(text, char_classes):
            buckets = subwords.astype(np.intp)
            embedding_sum += np.ones(len(buckets), np.float32) @ model.embeddings.take(
                buckets, axis=0
            )
            num_subwords += len(buckets)
            num_seen += np.count_nonzero(seen_mask.take(buckets))
        if num_subwords and model.languages:
            probabilities = _softmax(
                embedding_sum
                @ model.output
                * model.sharpness
                / (num_subwords + model.half_trust)
            )
            best = probabilities.argmax()
            rejected = (
                probabilities[best] < min_score
                or num_seen < model.min_familiarity * num_subwords
            )
            yield model.languages[best], float(probabilities[best]), bool(rejected)
        else:
            yield UNDETERMINED, 0.0, not num_subwords


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    Predictions depend only on the text, and ties go to the language that sorts first. A text is rejected if its
    score is below ``min_score`` or too few of its subwords were seen in training, as with an unknown script.
    Null texts and texts with no letters are labelled ``und`` with score 0 and rejected. A model with no
    languages labels every text ``und`` and rejects only those with no letters.
    """
    use_small_batches(docs.sparkSession)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (asdict(model), _build_character_classes())
    )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        fields, char_classes = model_broadcast.value
        result_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        return pa.array(
            list(
                _predict_languages(
                    LanguageModel(**fields), char_classes, min_score, texts
                )
            ),
            result_type,
        )

    return with_struct_fields(docs, identify(valid_utf8_or_empty(text_col)))
