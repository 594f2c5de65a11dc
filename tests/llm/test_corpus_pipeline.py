"""Test each pipeline stage on edge cases, and the full pipeline on injected defects."""

from collections import Counter

import pytest

import corpus_pipeline
from aislewise.sources.scratch import staged
from tests.compare import rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashes,
    words_of,
)

FOOTER = "All rights reserved by the made-up publisher of these pages."
PASSAGE = generate_prose(500, 8).replace("\n", " ")

# The ids that each stage retains when run in isolation on the edge-case rows.
EDGE_CASE_RETAINED_IDS = {
    "quality_rules": [1, 1, 2, 3, 3, None, None, -10, 2**62],
    "simhash_near_dedup": [1, 3, 3, None, 4, 7, 8, 9, -10, 2**62, 11],
    "substring_dedup": [1, 1, 3, 3, None, None, 4, 5, 6, 7, 8, 9, -10, 2**62, 11],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, name, stage
):
    docs = with_clashes(documents(spark, edge_case_rows()))
    result = stage(spark, docs, "unused")
    empty_result = stage(spark, docs.limit(0), "unused")
    ids = [row[0] for row in rows(result)]
    assert not rows(empty_result) and empty_result.dtypes == result.dtypes

    if name == "best_fit_packing":
        first_chunks = rows(result.filter("piece = 0").select("doc_id"))
        assert Counter(first_chunks) == Counter(row[:1] for row in edge_case_rows())
    elif name == "source_mixing":
        assert result.dtypes == docs.dtypes
        assert ids and Counter(ids) <= Counter(row[0] for row in 2 * edge_case_rows())
    else:
        assert result.dtypes == docs.dtypes
        assert Counter(ids) == Counter(EDGE_CASE_RETAINED_IDS[name])


def test_pipeline_removes_injected_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    # Vary the lengths so that whole documents can add up to the mixing targets.
    clean = {i: generate_prose(i, 6 + i % 17) for i in range(90)} | {
        90: generate_prose(90, 400)
    }
    injected = {
        **{i: f"{clean[i]}\n{FOOTER}" for i in range(30)},
        **{i: f"{clean[i]} {PASSAGE}" for i in (40, 41, 42)},
        100: "Too short.",
        101: "buy now " * 100,
        102: clean[50],
        103: clean[90] + " Extra.",
    }
    docs = documents(
        spark, [(i, text, "abc"[i % 3]) for i, text in (clean | injected).items()]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, str(tmp_path)))
        outputs[name] = rows(docs.select("doc_id", "text"))
    assert dict(outputs["quality_rules"]).keys() == {*clean, 102, 103}
    assert dict(outputs["simhash_near_dedup"]).keys() == clean.keys()
    assert dict(outputs["substring_dedup"]) == clean | {40: injected[40]}

    word_counts = {
        name: sum(len(words_of(text)) for _, text in output)
        for name, output in outputs.items()
    }
    assert word_counts["source_mixing"] == pytest.approx(
        1.5 * word_counts["substring_dedup"], rel=0.005
    )
    packed = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").select("doc_id")
    )
    assert Counter(rows(packed)) == Counter(row[:1] for row in outputs["source_mixing"])
