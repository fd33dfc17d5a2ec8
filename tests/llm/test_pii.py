"""Test PII redaction against a Python reference. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import regex

from orderlift.llm import pii, queries
from orderlift.llm.identifiers import Detector
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.support import get_physical_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
FRAGMENTS = [
    *(
        "a@b.c",
        "_d@e.f.",
        "@",
        "x",
        ".",
        " ",
        "-",
        "+",
        "(",
        "😀",
        "\n",
        "\ufeff",
        "0",
        "7",
    ),
    *(
        "1.2.3.4",
        "256.",
        "000000000000255.",
        "4111 1111-1111 1111",
        "+1 (555) 010-9999",
    ),
]


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_pii_spans(text: str) -> list[tuple]:
    matches = (
        (kind, x)
        for kind, pattern in PATTERNS.items()
        for x in regex.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def format_spans(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def forms(terms: list[str]) -> set[str]:
    return {form for term in terms for form in (term.lower(), term.lower()[:2] + "*")}


def reference_disclosure_scores(texts: list[str]) -> dict[str, float]:
    form_counts = Counter()
    entity_counts = Counter()
    joint_counts = Counter()
    for text in texts:
        masked_text, entities = text, set()
        for kind, start, end in find_pii_spans(text):
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
            value = text[start:end].lower()
            entities.add(
                (kind, re.sub(r"\D", "", value) if kind in ("card", "phone") else value)
            )
        doc_forms = forms(
            TERM_PATTERN.findall(text) + TERM_PATTERN.findall(masked_text)
        )
        form_counts.update(doc_forms)
        entity_counts.update(entities)
        joint_counts.update((entity, form) for entity in entities for form in doc_forms)
    max_scores = {}
    for (entity, form), count in joint_counts.items():
        prior = entity_counts[entity] / len(texts)
        disclosure = math.log(count / form_counts[form] / prior) / -math.log(prior)
        max_scores[form] = max(max_scores.get(form, -math.inf), disclosure)
    return max_scores


def test_detected_identifiers_match_reference_patterns(spark, mixed_rows, tmp_path):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1_500)]
    rows = [*mixed_rows, *enumerate(texts, 2000)]
    actual = queries.personal_data(
        spark, samples.write_corpus(tmp_path, documents=rows)
    ).collect()
    expected = []
    for doc_id, text in rows:
        spans = find_pii_spans(text or "")
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, format_spans(spans)))
    assert_same_rows(
        [(*row[:6], row.spans.split(",term:")[0]) for row in actual], expected
    )


def test_handles_long_runs_and_many_identifiers_per_document(spark):
    runs = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "@ 1.2 + b@" + "c." * 100_000 + "d",
    ]
    many_ips = " é ".join(
        f"10.0.{number // 256}.{number % 256}" for number in range(10_000)
    )
    # The same terms also appear in a document without identifiers, so none of them is revealing.
    pii_free_row = (3, " x ".join([*runs[:3], "@ 1.2 + é"]))
    redacted_df = pii.sanitize(
        samples.create_documents_df(
            spark, [(1, " x ".join(runs)), (2, many_ips), pii_free_row]
        )
    )
    masked_rows = [
        (1, " x ".join([*runs[:3], "@ 1.2 + [EMAIL]"])),
        (2, " é ".join(["[IP]"] * 10_000)),
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), [*masked_rows, pii_free_row])


@pytest.mark.usefixtures("as_if_large")
def test_disclosure_scores_are_computed_over_full_corpus(spark, standard_rows):
    policy = pii.RedactionPolicy(max_disclosure=0.51)
    scores = reference_disclosure_scores([text for _, text in standard_rows])
    revealing_terms = [
        item for item in scores.items() if item[1] > policy.max_disclosure
    ]
    assert 0 < len(revealing_terms) < len(scores)
    docs_df = samples.create_documents_df(spark, standard_rows)
    assert_same_rows(pii.find_revealing_terms(docs_df, policy), revealing_terms)


@pytest.mark.usefixtures("as_if_large")
def test_revealing_terms_are_generalized_or_removed(spark):
    expected_by_input = {
        "\ufeff😀 Write to Thorwald Qyx: t@q.example. Qyx!": "\ufeff😀 Write to Th* [REMOVED]: "
        "[EMAIL]. [REMOVED]!",
        "T@Q.example is the mail of thorwald qyx": "[EMAIL] is the [REMOVED] of th* [REMOVED]",
        "The host of Ulf is +1 10.20.30.40 today": "The [REMOVED] of [REMOVED] is [PHONE][IP] to*",
        **{
            f"Write to the {n}th office": f"Write to the {n}th office"
            for n in range(30)
        },
        None: None,
        "": "",
    }
    docs_df = samples.with_conflicting_columns(
        samples.create_documents_df(spark, enumerate(expected_by_input)), "spans"
    )
    redacted = pii.sanitize(docs_df).orderBy("doc_id").collect()
    samples.assert_columns_preserved(redacted)
    assert [row.text for row in redacted] == list(expected_by_input.values())


def test_masks_unique_name_cooccurring_with_unique_email(spark, tmp_path):
    texts = [
        "Write to Thorwald: t@q.example",
        *(f"Write to the {n}th office" for n in range(30)),
    ]
    corpus_dir = samples.write_corpus(tmp_path, documents=list(enumerate(texts)))
    flagged_df = queries.personal_data(spark, corpus_dir).where("spans != ''")
    assert_same_rows(
        flagged_df.select("doc_id", "spans"), [(0, "email:19:30,term:9:17")]
    )


def test_masks_name_at_any_position_in_document(spark):
    body = "to the office " * 10
    expected_by_input = {
        f"Thorwald {body}t@q.example": f"Th* {body}[EMAIL]",
        f"{body}Thekla k@q.example": f"{body}Th* [EMAIL]",
        f"Thekla {body}k@q.example": f"Th* {body}[EMAIL]",
        f"Thyra {body}thyra@q.example": f"Th* {body}[EMAIL]",
        f"{body}thyra@q.example": f"{body}[EMAIL]",
        f"{body}Thilo10.20.30.40 10.20.30.41": f"{body}Th*[IP] [IP]",
        **{f"{body}{n}": f"{body}{n}" for n in range(30)},
    }
    redacted_df = pii.sanitize(
        samples.create_documents_df(spark, enumerate(expected_by_input))
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == list(
        expected_by_input.values()
    )


def test_entity_in_every_document_is_masked_and_has_no_revealing_terms(spark):
    policy = pii.RedactionPolicy(detectors=[Detector("illness", r"(?i)\bflu\b")])
    redacted_df = pii.sanitize(
        samples.create_documents_df(spark, [(1, "Ulf has Flu")] * 2), policy
    )
    assert_same_rows(redacted_df.select("text"), [("Ulf has [ILLNESS]",)] * 2)


def test_plans_have_no_python_udfs_or_cross_joins(spark, small_dir, monkeypatch):
    plans, original_settle = [], pii.settle
    monkeypatch.setattr(
        pii,
        "settle",
        lambda df: plans.append(get_physical_plan(df)) or original_settle(df),
    )
    plans.append(get_physical_plan(queries.personal_data(spark, small_dir)))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|ExistingRDD", "".join(plans)
    )
