"""Segment refresh job: load a batch of searches, advance the window and relabel its users."""

from pyspark.sql import DataFrame

from aislewise.functions.calendar import TimeWindow
from aislewise.operators.embedding import QueryEncoder
from aislewise.operators.searches import filter_recent_searches
from aislewise.plans.search_log import SearchLog, write_documents
from aislewise.plans.segmentation import load_model
from aislewise.plans.stages import run_stages
from aislewise.sources.journal import Step

CURRENT_SEGMENTS = "current_segments"


def refresh_segments(
    documents: DataFrame,
    search_log: SearchLog,
    model_dir: str,
    encoder: QueryEncoder,
    window: TimeWindow,
    run_id: str,
    until: str = "segments",
) -> list[str]:
    """Run the pending 'append' and 'segments' stages through ``until``, and return their names.

    Appends the raw ``documents`` to the log, then overwrites its ``current_segments`` table with
    the window's users, their features and the cluster assigned by the model in ``model_dir``.
    The model is not retrained. Reuse a ``run_id`` to resume an interrupted run, and use a new one
    for each new batch.
    """
    model = load_model(documents.sparkSession, model_dir)

    def label_users(step: Step) -> None:
        features = encoder.pack_users(
            filter_recent_searches(search_log.searches, window)
        )
        step.publish({CURRENT_SEGMENTS: model.label(features, encoder.format)})
        step.notes["segments as of"] = window.end.isoformat()

    stages = {
        "append": lambda step: write_documents(step, documents),
        "segments": label_users,
    }
    return run_stages(search_log.journal, run_id, stages, until)
