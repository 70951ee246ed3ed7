"""Job steps between which a run can be interrupted and safely restarted."""

import logging
from collections.abc import Callable
from enum import StrEnum

logger = logging.getLogger(__name__)


class Step(StrEnum):
    HISTORY_WRITTEN = "snapshot history written"
    SNAPSHOT_WRITTEN = "active snapshot written"
    LOAN_STAGE_WRITTEN = "customer stage written"
    FUNNEL_STAGE_WRITTEN = "funnel stage written"
    LOAD_RECORDED = "loaded files recorded"
    FILES_ARCHIVED = "loaded files archived"
    FINAL_FUNNEL_WRITTEN = "final funnel written"


# Callback invoked after each step is committed. Raising an exception aborts the job at that step.
StepListener = Callable[[Step], None]


def log_step(step: Step) -> None:
    logger.info("%s", step)
