"""Helpers for making jobs idempotent."""

import logging
from contextlib import AbstractContextManager

from deedhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


def already_ran(warehouse: Warehouse, job: str) -> bool:
    """Return whether the job has already finished and can be skipped, logging a message if so."""
    finished = warehouse.has_finished(job)
    if finished:
        log.info("%s has finished before; nothing to do", job)
    return finished


def begin_next_run(
    warehouse: Warehouse, job: str
) -> AbstractContextManager[Transaction]:
    """Open a transaction for a job that derives its pending work from table state, so its runs can share a name."""
    return warehouse.transaction(job, step=warehouse.snapshot().version)
