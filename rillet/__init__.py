"""rillet: batch reports over readings, purchases, freight quotes, survey answers and sessions.

Every job is a lazy ``DataFrame -> DataFrame`` transformation built from Spark's own
expressions, so Catalyst prunes columns, pushes filters into the scan and plans
partial aggregation before each shuffle. Readers live in ``rillet.sources``,
column expressions in ``rillet.functions``, reusable relational building blocks in
``rillet.operators``, the reports themselves in ``rillet.plans`` and the
incremental versions in ``rillet.streaming``.
"""

__version__ = "0.1.0"
