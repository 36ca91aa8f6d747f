"""Test doubles for `Transaction.commit` that simulate a job crash immediately before or after the commit."""

from deedhouse.sources.warehouse import Transaction

ORIGINAL_COMMIT = Transaction.commit


def crash_before(transaction, step):
    raise RuntimeError("stopped")


def crash_after(transaction, step):
    ORIGINAL_COMMIT(transaction, step)
    raise RuntimeError("stopped")
