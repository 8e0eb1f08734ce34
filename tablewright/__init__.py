"""tablewright: table work on Spark.

Load files against a declared schema while keeping rejected records, run
parameterised analytical queries, apply updates, deletes and upserts, keep
tables current from change feeds and streams, and export results losslessly.
Everything is expressed with Spark's public DataFrame, SQL and Structured
Streaming APIs so that Catalyst plans the work and executors do it.
"""

from tablewright.session import scratch_root, new_scratch_dir

__all__ = ["scratch_root", "new_scratch_dir"]
