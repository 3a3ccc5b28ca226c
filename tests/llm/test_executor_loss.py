"""Tests that results are unchanged when shuffle output is lost and stages are retried."""

from reliefgrid.llm import queries
from tests.support import assert_same_rows, losing_the_executor, run_concurrently

# These queries number rows, partition by range or write files from tasks, so retries are a risk.
FAULT_SENSITIVE_QUERIES = (
    queries.boilerplate_lines,
    queries.embedding_duplicates,
    queries.language_model_scores,
    queries.near_duplicate_classes,
    queries.token_file_checksums,
)


def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root):
    folder = str(data_root / "sf0.001")
    queries_by_name = {query.__name__: query for query in FAULT_SENSITIVE_QUERIES}
    baseline = run_concurrently(spark, queries_by_name, folder)
    with losing_the_executor(spark):
        with_failures = run_concurrently(spark, queries_by_name, folder)
    for name in queries_by_name:
        assert_same_rows(with_failures[name].result(), baseline[name].result())
