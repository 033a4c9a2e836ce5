"""Structured Streaming jobs that refresh the warehouse as files arrive.

The warehouse accepts arbitrarily late data, so there is no watermark to bound Spark's state store.
State is kept in the output tables instead. Each micro-batch uses its batch ID as the run number,
which makes replays idempotent. Every job owns one folder; its ``writer`` leaves the trigger
to the caller, and its ``read`` returns the stored output.
"""
