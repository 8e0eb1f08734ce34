"""Structured Streaming jobs over the payment, change, statement and file streams.

Each job is started with :func:`tablewright.streaming.common.run_stream`
against a checkpoint folder; restarting with the same folder continues
where the last run stopped.  State lives in Spark's state store; jobs that
write through ``foreachBatch`` put each batch's rows in a folder named by
the batch id and record the batch as committed afterwards, so a batch
replayed after a failure rewrites its own folder and is never counted twice.
"""
