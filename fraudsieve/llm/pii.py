"""PII detection and masking, with context patterns bootstrapped from the corpus itself.

Validated emails, IP addresses, card numbers and phone numbers are the seeds. The words around them
form patterns, such as ``call me _``. Confidence propagates through a bipartite graph of patterns and
identifier-like tokens: from known identifiers to the patterns they occur in, and from those patterns
to unknown tokens. Everything is implemented with DataFrame operations.

Offsets are 0-based code point positions, and a span's ``end`` is exclusive. Intermediate tables hold
hashes of identifiers and patterns, never their text.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudsieve.functions.names import named
from fraudsieve.llm.expressions import (
    let,
    record,
    prefix_scan,
    text_or_empty,
    valid_utf8_or_empty,
)
from fraudsieve.llm.frames import row_key, materialize, with_spans
from fraudsieve.operators.joins import join_lookup
from fraudsieve.sources.scratch import work_folder

SEED_KINDS = ("email", "ip", "card", "phone")
DISCOVERED_KIND = "identifier"
KINDS = (*SEED_KINDS, DISCOVERED_KIND)

# Possessive quantifiers and guards on the match start keep matching linear and avoid stack overflows.
_PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # A whole token containing a digit; its parts may be joined by single separator characters.
    DISCOVERED_KIND: r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][._/@-])(?:[A-Za-z]++[._/@-]?+)*+"
    r"[0-9][A-Za-z0-9]*+(?:[._/@-][A-Za-z0-9]++)*+",
}

_CONTEXT_CHARS = 48
_CONTEXT_TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class BootstrapSettings:
    """Iteration count and thresholds for pattern bootstrapping.

    A pattern's confidence is the summed confidence of the n distinct tokens it matches, divided by n + 1. It is
    trusted if this reaches ``min_confidence``, at least ``min_support`` of the tokens are known, and they make up
    ``min_precision`` of n + 1. A token's confidence is the probability that any of its trusted patterns is
    correct, times ``decay``. Confidence thus decays with distance from the seeds, which prevents semantic drift.
    """

    iterations: int = 3
    min_support: int = 3
    min_precision: float = 0.6
    min_confidence: float = 0.4
    decay: float = 0.9


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), to_luhn_value),
            F.lit(0),
            lambda a, b: a + b,
        )
        % 10
        == 0
    )


_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    ),
    "card": lambda value: let(
        _extract_digits(value),
        lambda digits: F.length(digits).between(12, 19) & _passes_luhn(digits),
    ),
    "phone": lambda value: F.length(_extract_digits(value)).between(9, 15),
    DISCOVERED_KIND: lambda value: F.length(value) >= 6,
}


def _find_valid_matches(text: Column, kind: str) -> Column:
    """Return the leftmost non-overlapping matches of one PII kind that pass validation."""

    def build_mention(value: Column, end: Column) -> Column:
        mention = record(
            start=end - F.length(value),
            kind_no=F.lit(KINDS.index(kind)),
            end=end,
            token=F.xxhash64(value),
        )
        return F.when(_VALIDATORS[kind](value), mention)

    def locate_matches(matches: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value)),
            lambda a, b: a + b,
        )
        return F.array_compact(F.zip_with(matches, ends, build_mention))

    def to_mentions(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, _PII_PATTERNS[kind])),
            lambda gaps: locate_matches(matches, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(_PII_PATTERNS[kind]), 0), to_mentions)


def _is_seed(mention: Column) -> Column:
    return mention["kind_no"] < len(SEED_KINDS)


def _drop_seed_overlaps(ordered: Column) -> Column:
    """Drop non-seed mentions that overlap a seed. The mentions must be sorted by start offset."""
    seed_ends = prefix_scan(
        F.transform(ordered, lambda m: F.when(_is_seed(m), m.end)), F.greatest
    )
    seed_starts = F.reverse(
        prefix_scan(
            F.reverse(F.transform(ordered, lambda m: F.when(_is_seed(m), m.start))),
            F.least,
        )
    )

    def filter_mentions(seed_bounds: Column) -> Column:
        def should_keep(mention: Column, i: Column) -> Column:
            overlaps = (seed_bounds[i].last_end > mention.start) | (
                seed_bounds[i].next_start < mention.end
            )
            return _is_seed(mention) | ~F.coalesce(overlaps, F.lit(False))

        return F.filter(ordered, should_keep)

    return let(
        F.zip_with(
            seed_ends,
            seed_starts,
            lambda end, start: record(last_end=end, next_start=start),
        ),
        filter_mentions,
    )


def _encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32. Slicing UTF-8 by code point would rescan from the start each time."""
    return F.encode(text, "UTF-32")


def _substring_utf32(utf32: Column, start: Column, end: Column) -> Column:
    # The decoder strips one byte order mark, so prepend one to preserve any in the text itself.
    return F.decode(
        F.concat(
            F.lit(BOM_UTF32_BE), F.substring(utf32, 4 * start + 1, 4 * (end - start))
        ),
        "UTF-32",
    )


def _hash_context_patterns(utf32: Column, mention: Column) -> Column:
    """Hash the two-token contexts before, around and after a mention, skipping those with no letters."""

    def tokenise(start: Column, end: Column) -> Column:
        normalised = F.regexp_replace(
            F.lower(_substring_utf32(utf32, start, end)), "[0-9]+", "0"
        )
        return F.regexp_extract_all(normalised, F.lit(_CONTEXT_TOKEN_PATTERN), 0)

    def hash_patterns(before: Column, after: Column) -> Column:
        window = [
            F.get(before, 1),
            F.get(before, 0),
            F.lit("\t"),
            F.get(after, 0),
            F.get(after, 1),
        ]
        patterns = F.array(*(F.concat_ws(" ", *window[i : i + 3]) for i in range(3)))
        valid_patterns = F.filter(
            F.array_distinct(patterns), lambda pattern: pattern.rlike(r"\p{L}")
        )
        return F.transform(valid_patterns, lambda pattern: F.xxhash64(pattern))

    preceding_reversed = F.reverse(
        tokenise(F.greatest(mention.start - _CONTEXT_CHARS, F.lit(0)), mention.start)
    )
    following = tokenise(mention.end, mention.end + _CONTEXT_CHARS)
    return let(
        preceding_reversed,
        lambda before: let(following, lambda after: hash_patterns(before, after)),
    )


def _extract_mentions(docs: DataFrame, key: Column, text_col: str) -> DataFrame:
    """Extract seeds and identifier-like tokens as ``key``, ``start``, ``kind_no``, ``end``, ``token``, ``patterns``."""

    def find_mentions(text: Column, utf32: Column) -> Column:
        matches = let(
            F.sort_array(
                F.concat(*(_find_valid_matches(text, kind) for kind in KINDS))
            ),
            _drop_seed_overlaps,
        )
        return F.transform(
            matches, lambda m: m.withField("patterns", _hash_context_patterns(utf32, m))
        )

    mentions = let(
        valid_utf8_or_empty(text_col),
        lambda text: let(_encode_utf32(text), lambda utf32: find_mentions(text, utf32)),
    )
    # Prefilter the rows: every PII kind contains a digit or an at sign.
    candidates = docs.filter(text_or_empty(text_col).rlike("[0-9@]")).select(
        key.alias("key"), mentions.alias("mentions")
    )
    # Use inline_outer: with a plain inline, Spark would infer a filter that searches each text a second time.
    return candidates.select("key", F.inline_outer("mentions")).filter(
        "token IS NOT NULL"
    )


def _bootstrap_tokens(
    mentions: DataFrame, seeds: DataFrame, settings: BootstrapSettings, folder: str
) -> DataFrame:
    """Return the seed tokens and those discovered through trusted patterns, as ``token`` and ``confidence``."""
    edges = materialize(
        mentions.select("token", F.explode("patterns").alias("pattern")).distinct(),
        folder,
    )
    known_tokens = materialize(
        seeds.distinct().withColumn("confidence", F.lit(1.0)), folder
    )
    support = F.count("confidence")
    smoothed_count = F.count("*") + 1
    pattern_confidence = F.sum("confidence") / smoothed_count
    is_precise = (support >= settings.min_support) & (
        support / smoothed_count >= settings.min_precision
    )
    propagated_confidence = settings.decay * (1 - F.product(1 - F.col("trust")))
    # Round to multiples of 2**-16 so that floating-point sums don't depend on row order.
    confidence = F.greatest(
        F.max("confidence"), F.round(propagated_confidence * 2**16) / 2**16
    ).alias("confidence")
    for _ in range(settings.iterations):
        by_pattern = join_lookup(
            edges, known_tokens, ["token"], "pattern", "left"
        ).groupBy("pattern")
        trusted = by_pattern.agg(
            F.when(is_precise, pattern_confidence).alias("trust")
        ).filter(F.col("trust") >= settings.min_confidence)
        trusted_edges = join_lookup(
            edges, materialize(trusted, folder), ["pattern"], "token"
        )
        evidence = trusted_edges.select("token", "trust").unionByName(
            known_tokens, allowMissingColumns=True
        )
        known_tokens = materialize(evidence.groupBy("token").agg(confidence), folder)
    return known_tokens


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``pii_spans``: structs of ``kind``, ``start`` and ``end``, sorted by start and then in ``KINDS`` order.

    Each seed kind is matched independently, so spans may overlap, and a match that fails validation is
    dropped without a retry. A discovered token (at least six characters, including a digit) is marked
    wherever it occurs outside a seed span. The first column of ``seeds`` may list additional tokens known
    to be PII, such as customer numbers.

    Null and empty texts have no spans. Duplicate rows and passages get the same spans and do not increase
    a pattern's support.
    """
    key = row_key(id_col, text_or_empty(text_col))
    is_seed = F.col("kind_no") < len(SEED_KINDS)
    spans = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "kind_no", "end"))),
        lambda span: record(
            kind=F.lit(list(KINDS))[span.kind_no], start=span.start, end=span.end
        ),
    )
    with work_folder(docs.sparkSession, "pii") as folder:
        mentions = materialize(_extract_mentions(docs, key, text_col), folder)
        seed_tokens = mentions.filter(is_seed).select("token")
        if seeds is not None:
            seed_tokens = seed_tokens.union(
                seeds.select(F.xxhash64(text_or_empty(seeds.columns[0])))
            )
        known_tokens = _bootstrap_tokens(
            mentions, seed_tokens, settings, folder
        ).select("token")
        pii_mentions = mentions.filter(is_seed).unionByName(
            join_lookup(mentions.filter(~is_seed), known_tokens, ["token"], "key")
        )
        spans_by_key = materialize(
            pii_mentions.groupBy("key").agg(spans.alias("spans"))
        )
    return with_spans(docs, key, spans_by_key, "pii_spans")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans merge under the first one's kind."""

    def apply_masks(utf32: Column, max_ends: Column) -> Column:
        def mask_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            return F.when(
                span.start >= previous_end,
                F.concat(
                    _substring_utf32(utf32, previous_end, span.start), placeholder
                ),
            )

        suffix = _substring_utf32(
            utf32, F.element_at(max_ends, -1), F.shiftright(F.length(utf32), 2)
        )
        return F.concat(F.array_join(F.transform(spans, mask_segment), ""), suffix)

    ends = prefix_scan(spans["end"], F.greatest)
    masked_text = let(
        _encode_utf32(F.make_valid_utf8(text)),
        lambda utf32: let(ends, lambda max_ends: apply_masks(utf32, max_ends)),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)


def mask_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Run :func:`find_personal_data`, then :func:`mask_spans`. Null texts and texts with no spans are unchanged."""
    annotated = find_personal_data(docs, seeds, settings, id_col, text_col)
    return annotated.withColumn(
        text_col, mask_spans(named(text_col).cast("string"), F.col("pii_spans"))
    )
