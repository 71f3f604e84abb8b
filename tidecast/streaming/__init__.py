"""Structured Streaming jobs: keep the quote panel current and answer forecast
requests as they arrive.  Both write through ``foreachBatch`` into tables
whose updates are idempotent per micro-batch, and save progress in a
checkpoint folder so a restarted query resumes without loss or repeats."""
