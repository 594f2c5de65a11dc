"""Resumable execution of multi-stage jobs."""

import logging
from collections.abc import Callable, Mapping

from aislewise.sources.journal import Journal, Step

_log = logging.getLogger(__name__)


def run_stages(
    journal: Journal,
    run_id: str,
    stages: Mapping[str, Callable[[Step], object]],
    until: str,
) -> list[str]:
    """Run the pending stages of ``run_id`` up to and including ``until``, and return their names.

    Each stage's writes and its completion marker are committed atomically.
    """
    stage_names, executed = list(stages), []
    for stage in stage_names[: stage_names.index(until) + 1]:
        step_name = f"{stage} of run {run_id}"
        if journal.notes.get(step_name) == "finished":
            _log.info("skipping the finished %s", step_name)
            continue
        with journal.step(step_name) as step:
            stages[stage](step)
            step.notes[step_name] = "finished"
        _log.info("finished the %s", step_name)
        executed.append(stage)
    return executed
