"""Batch jobs that modify a warehouse.

Jobs that could insert the same rows twice take a `job` name as an idempotency key. It is stored with the commit, so
rerunning the job under the same name, after an interruption or by mistake, is a no-op.
"""
