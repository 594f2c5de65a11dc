"""Test the corpus jobs through the CLI and with executor loss between steps."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from aislewise.llm import queries
from aislewise.llm.cli import main
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import documents, edge_case_rows, generate_prose
from tests.test_executor_loss import simulate_executor_loss


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    regular_rows = [
        (100 + i, generate_prose(100 + i % 50), "abc"[i % 3]) for i in range(60)
    ]
    documents(spark, edge_case_rows() + regular_rows).write.parquet(
        str(folder / "documents.parquet")
    )
    return str(folder)


def test_cli_writes_sequences_matching_manifest(spark, data_dir, tmp_path):
    main(["training_sequences", "--data", data_dir, "--save", str(tmp_path / "out")])
    actual = spark.read.parquet(str(tmp_path / "out")).select(
        "sequence_id", F.length("ids")
    )
    expected = (
        queries.packed_pieces(spark, data_dir)
        .groupBy("sequence_id")
        .agg(4 * F.sum("length"))
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", [corpus_pipeline.run, queries.likelihood_scores])
def test_executor_loss_does_not_change_results(spark, data_dir, monkeypatch, job):
    expected = rows(job(spark, data_dir))
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(*args) -> None:
        original_write(*args)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    assert_same_rows(job(spark, data_dir), expected)
