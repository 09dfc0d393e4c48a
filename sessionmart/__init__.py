"""sessionmart: clickstream lakehouse jobs on Apache Spark.

Raw click events become user sessions (silver), sessions become a tested
daily revenue mart (gold), and the marts feed dashboard reports.  Every step
is a plain DataFrame function over built-in Spark operators; I/O lives in
``sessionmart.sources`` and ``sessionmart.plans``, streaming jobs in
``sessionmart.streaming``.
"""

from sessionmart.config import build_session, scratch_folder

__all__ = ["build_session", "scratch_folder"]
