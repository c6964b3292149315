"""End-to-end tests for the corpus pipeline, using sample documents and injected edge cases."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from loanloom.sources.literal import create_local_dataframe
from loanloom.sources.scratch import materialize
from tests.llm.support import unpack_token_ids, read_sample_rows, with_extra_columns
from tests.llm.test_language import generate_language_text
from tests.llm.test_packing import assert_packed_by_best_fit
from tests.llm.test_repeats import brute_force as without_repeats
from tests.llm.test_simhash import brute_force as simhash_groups

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, library_ids):
    clean_texts = {
        n: generate_language_text("da" if n % 2 else "es", n, 80) for n in range(20)
    }
    passage = generate_language_text("es", 100, 55)
    long_text = generate_language_text("da", 101, 30_000)
    edge_cases = {
        30: None,
        31: "",
        32: "12 34",
        33: clean_texts[0],
        34: long_text,
        35: long_text + " vi",
        36: f"lala {passage} cici",
        37: f"{generate_language_text('es', 102, 80)} {passage}",
        38: generate_language_text("da", 1, 40),
    }
    rows = [
        (n, text, "da" if n % 2 else "es", None, None)
        for n, text in clean_texts.items()
    ]
    rows += [(n, text, None, "planted", 0) for n, text in edge_cases.items()]
    rows += [rows[5], (None, generate_language_text("es", 103), None, None, None)]
    docs = with_extra_columns(
        create_local_dataframe(spark, rows, SCHEMA), "score", "id", "repeats", "length"
    )

    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
    language_filtered, deduplicated, cleaned, pieces = stage_outputs

    assert len(language_filtered) == len(rows) - 3
    assert {row.doc_id for row in language_filtered} == {
        *clean_texts,
        *range(33, 39),
        None,
    }
    assert len(deduplicated) == len(clean_texts) + 5
    assert {row.doc_id for row in deduplicated} == {*clean_texts, 34, 36, 37, 38, None}
    texts = {row.doc_id: row.text for row in cleaned}
    assert texts == clean_texts | {
        1: " ".join(clean_texts[1].split()[40:]),
        34: long_text,
        36: "lala cici",
        37: generate_language_text("es", 102, 80),
        None: generate_language_text("es", 103),
    }
    assert all(
        row.n_chars == len(row.text) and row.repeats == "repeats" for row in cleaned
    )

    token_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda row: row.piece):
        token_ids[piece.doc_id] += unpack_token_ids(piece.ids)
    assert token_ids == {
        doc_id: [*library_ids(text), 2] for doc_id, text in texts.items()
    }
    assert_packed_by_best_fit(pieces, 1024)


def test_retained_sample_documents_match_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(small_dir, "documents")
    }
    canonical_ids = {component for *_, component in simhash_groups(texts.items())}
    cleaned = without_repeats([(doc_id, texts[doc_id]) for doc_id in canonical_ids], 35)
    packed = run(spark, small_dir).where(F.col("piece") == 0).select("doc_id").collect()
    assert sorted(row.doc_id for row in packed) == sorted(
        n for n, *_, words in cleaned if words
    )


@pytest.mark.parametrize("rows", [[], [(None,) * 5]])
def test_empty_or_all_null_input_produces_no_pieces(spark, tmp_path, rows):
    create_local_dataframe(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run(spark, str(tmp_path)).collect() == []
