"""Parse pages captured from the county website into rows. Extractors run entirely in the JVM and never shuffle.

Building a page-parsing expression takes about a thousand JVM calls. Column expressions are immutable and independent of
the session, so each is built once and reused across all jobs and micro-batches.
"""
