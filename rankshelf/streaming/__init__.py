"""Structured Streaming jobs that keep warehouse tables up to date.

Rows may arrive out of order and arbitrarily late, so no job sets a watermark. Spark may reprocess the last
micro-batch after a restart. This is safe because every update is idempotent and makes one commit per table.
"""
