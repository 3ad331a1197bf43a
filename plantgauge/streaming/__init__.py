"""Structured Streaming jobs that incrementally update tables as files arrive.

Records can arrive months late and must still be counted, so no job sets a watermark. State that would
grow unbounded is kept in the job's table, where partition pruning applies, rather than in Spark's
state store. Every job produces the same result regardless of input order and batching, and resumes
from its directory on restart.
"""
