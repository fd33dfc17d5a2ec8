"""Test the corpus pipeline per stage and end to end. Names, addresses and junk text are synthetic."""

from __future__ import annotations

import re
from itertools import pairwise

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderlift.llm import queries
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.llm.samples import prose
from tests.support import SimulatedCrash, stopped_before_marker

QUERIES = [
    queries.best_fit_packing,
    queries.nearest_neighbours,
    queries.personal_data,
    queries.license_scan,
    queries.quality_rules,
    queries.quality_classifier,
    queries.simhash_groups,
    queries.byte_pair_round_trip,
    queries.line_dedup,
    queries.substring_dedup,
    corpus_pipeline.run,
]


def remove_unique_words(text: str, *other_texts: str) -> str:
    """Redact words absent from ``other_texts``, as expected for a document with a unique email."""
    shared_words = set(re.findall(r"\w+", " ".join(other_texts).lower()))
    prefixes = {word[:2] for word in shared_words}

    def redact_word(word: str) -> str:
        if word.lower() in shared_words:
            return word
        return (
            f"{word[:2]}*"
            if len(word) > 2 and word[:2].lower() in prefixes
            else "[REMOVED]"
        )

    return re.sub(r"\w+", lambda match: redact_word(match[0]), text)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, samples.write_corpus(tmp_path)).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = "Follow us for more of the stories that matter to you."
    rows = [
        (1, f"{prose(1)}\n{footer}"),
        (2, prose(2).upper()),
        (3, f"{prose(3)}\n{footer.replace('you.', 'you!!')}"),
        (4, prose(1)),
        (5, prose(3).replace("the", "The").replace("and", "AND")),
        (6, f"{prose(6)} Mail: someone@mail.example"),
        (7, None),
    ]
    masked_text = remove_unique_words(f"{prose(6)} Mail:", rows[0][1], prose(3))
    expected_rows = [rows[0], (3, prose(3)), (6, f"{masked_text} [EMAIL]")]
    packed_df = corpus_pipeline.run(
        spark, samples.write_corpus(tmp_path, documents=rows)
    )
    expected_df = queries.build_packing_plan(
        samples.create_documents_df(spark, expected_rows)
    )
    assert_same_rows(
        *(df.drop("sequence_id", "offset") for df in (packed_df, expected_df))
    )


def test_unique_name_with_unique_email_is_masked_before_packing(spark, tmp_path):
    other_rows = [(1, f"{prose(1, 30)} {prose(3)}"), (2, f"{prose(2, 30)} {prose(4)}")]
    body = f"{prose(1, 30)} {prose(2, 30)}"
    rows = [*other_rows, (3, f"{body} Thorwald t@q.example")]
    expected_rows = [*other_rows, (3, f"{body} Th* [EMAIL]")]
    packed_df = corpus_pipeline.run(
        spark, samples.write_corpus(tmp_path, documents=rows)
    )
    expected_df = queries.build_packing_plan(
        samples.create_documents_df(spark, expected_rows)
    )
    assert_same_rows(
        *(df.drop("sequence_id", "offset") for df in (packed_df, expected_df))
    )


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [("quality_rules", 8), ("line_dedup", 17), ("simhash_near_dedup", 13), ("pii", 18)],
)
def test_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, name, n_rows):
    rows = [
        (i, x, None, "web", None if x is None else len(x))
        for i, x in samples.EDGE_CASE_ROWS
    ]
    corpus_dir = samples.write_corpus(tmp_path, documents=rows)
    docs_df = queries.read_table(spark, corpus_dir)
    conflicting_df = samples.with_conflicting_columns(
        docs_df, "kept", "spans", "removed_lines"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, conflicting_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    actual = result_df.collect()
    assert len(actual) == n_rows
    assert all(
        x[2:] == (None, "web", None if x.text is None else len(x.text)) for x in actual
    )


def test_packing_stage_includes_every_edge_case_row(spark, tmp_path):
    docs_df = samples.with_conflicting_columns(
        samples.create_documents_df(spark, samples.EDGE_CASE_ROWS), "length"
    )
    first_chunks_df = corpus_pipeline.pack_sequences(
        spark, docs_df, str(tmp_path)
    ).filter("piece = 0")
    assert_same_rows(
        first_chunks_df.select("doc_id"), [row[:1] for row in samples.EDGE_CASE_ROWS]
    )


def test_pipeline_resumes_after_crash_and_writes_sequences(
    spark, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    rows = [
        (1, prose(1)),
        (2, prose(1)),
        (3, f"{prose(3)} someone@mail.example"),
        (4, None),
    ]
    corpus_dir = samples.write_corpus(tmp_path / "data", documents=rows)
    args = ["--data-dir", corpus_dir, "--out", out.path]
    with stopped_before_marker("simhash_near_dedup"), pytest.raises(SimulatedCrash):
        corpus_pipeline.main(args)
    committed_files = set(out.read("line_dedup").inputFiles())

    corpus_pipeline.main(args)

    assert set(out.read("line_dedup").inputFiles()) == committed_files
    report = out.read("reports/stages").orderBy("step").collect()
    assert [row.n_documents for row in report] == [4, 3, 2, 2, 2]
    (sequence,) = out.read("sequences").collect()
    chunks = (
        sequence.ids[start:end] for start, end in pairwise([*sequence.offsets, None])
    )
    encode = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    ).encode
    assert dict(zip(sequence.doc_ids, chunks)) == {
        doc_id: [*encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in [
            rows[0],
            (3, f"{remove_unique_words(prose(3), prose(1))} [EMAIL]"),
        ]
    }
