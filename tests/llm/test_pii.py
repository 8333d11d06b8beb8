"""Test PII seed spans against reference regular expressions, and check bootstrapped identifier discovery.

All addresses, numbers and identifiers in this module are synthetic.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

from fraudsieve.llm import pii, queries
from fraudsieve.operators import joins
from fraudsieve.session import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    assert_native,
    edge_case_rows,
    read_sample_rows,
    create_texts_df,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_SEEDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_SEEDS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_discovered_values(rows: list) -> set[str]:
    return {
        row.text[start:end]
        for row in rows
        for kind, start, end in row.pii_spans
        if kind == pii.DISCOVERED_KIND
    }


def test_seed_spans_match_reference_regexes(spark):
    parts = "a.b@c.de x@y @ . - + ( ) 🙂 é 0 7 25 256 0001.2.3.4 1.2.3.99999999999 +1 (202) 555-0143 ٤".split()
    parts += [
        " ",
        " ",
        "\n",
        "4111111111111111",
        "4111 1111-1111 1111",
        "+44 20 7946 0958",
        "10.0.0.255",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    rows = pii.find_personal_data(create_texts_df(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        seeds = [span for span in row.pii_spans if span.kind != pii.DISCOVERED_KIND]
        discovered = [
            span for span in row.pii_spans if span.kind == pii.DISCOVERED_KIND
        ]
        assert seeds == reference_spans(row.text)
        assert not any(
            span.start < seed.end and seed.start < span.end
            for span in discovered
            for seed in seeds
        )
    assert {span.kind for row in rows for span in row.pii_spans} >= set(pii.SEED_KINDS)


def test_bootstrapping_discovers_identifiers_iteratively_without_false_positives(spark):
    handles = [f"ka{number}-lomi" for number in range(4)]
    texts = [
        *(f"Reach Me at user{number}@mail.example" for number in range(12)),
        *(f"reach me at {handle}" for handle in handles),
        *(f"member id {handle}" for handle in [*handles, "ZZ-90817"]),
        "as said, ZZ-90817.",
        *(f"part number XR-{number}000" for number in range(9)),
        *(f"part number 10.0.0.{number}" for number in range(3)),
        *["copied line 10.1.1.1"] * 30,
        "copied line QQ-55555",
    ]
    docs = create_texts_df(spark, texts)
    assert get_discovered_values(
        pii.find_personal_data(
            docs, settings=pii.BootstrapSettings(iterations=1)
        ).collect()
    ) == set(handles)
    assert get_discovered_values(pii.find_personal_data(docs).collect()) == {
        *handles,
        "ZZ-90817",
    }


def test_learns_patterns_from_custom_seeds(spark):
    numbers = [f"C-{number}0042" for number in range(5)]
    docs = create_texts_df(
        spark,
        [*(f"customer no {number}" for number in numbers), "released on 2031-05-06"],
    )
    seeds = create_small_df(spark, zip([*numbers[:4], None]), "value string")
    assert get_discovered_values(
        pii.find_personal_data(
            docs, seeds, pii.BootstrapSettings(iterations=1)
        ).collect()
    ) == set(numbers)


def test_masking_handles_overlapping_spans_and_long_adversarial_texts(spark):
    bom = "\N{BYTE ORDER MARK}"
    adversarial = f"{'a' * 200_000} {'1' * 200_000} x{'.y' * 50_000} +{'1 ' * 50_000}@"
    cases = {
        f"{bom}🙂 a@b.cd{bom}é 10.0.0.1": f"{bom}🙂 <EMAIL>{bom}é <IP>",
        "to 4111111111111111@10.0.0.1.example, +1 202 555 0143.": "to <EMAIL>, <PHONE>.",
        "ä a@b.cd" * 5000: "ä <EMAIL>" * 5000,
        adversarial: adversarial,
    }
    masked = pii.mask_personal_data(
        create_texts_df(spark, cases), settings=pii.BootstrapSettings(iterations=0)
    )
    assert [row.text for row in masked.orderBy("doc_id").collect()] == list(
        cases.values()
    )
    assert_native(masked)


def test_masking_changes_only_pii_in_edge_case_rows(odd_docs, no_docs, monkeypatch):
    settings = pii.BootstrapSettings(iterations=1)
    assert pii.mask_personal_data(no_docs, settings=settings).collect() == []
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rows = pii.mask_personal_data(
        odd_docs.union(odd_docs).selectExpr("*", "1 AS pii_spans"), settings=settings
    ).collect()
    expected = [
        (row[0], row[1] and row[1].replace("kim.77@mail.example.com", "<EMAIL>"))
        for row in edge_case_rows()
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(2 * expected)
    assert_conflicting_columns_preserved(rows)


def test_report_counts_and_hashes_seed_spans(spark, sample_dir):
    report = {
        row.doc_id: row
        for row in queries.personal_data_report(spark, sample_dir).collect()
    }
    for doc in read_sample_rows(sample_dir):
        spans, row = reference_spans(doc["text"]), report.pop(doc["doc_id"])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_SEEDS
        )
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(row.spans.split(","))
    assert not report
