"""tabaudit: data-quality checks, profiles and leaderboards on Spark DataFrames.

* ``tabaudit.functions``: column expressions (checks, ratios, time parsing).
* ``tabaudit.operators``: ``DataFrame -> DataFrame`` transforms (cleaning,
  checks, summaries, ranking, de-duplication, rule-driven checks).
* ``tabaudit.sources``: CSV, CSV-line ingest, pandas, parquet tables and the
  snapshot-based current table.
* ``tabaudit.plans``: ready-to-run jobs over a folder of parquet tables.
* ``tabaudit.streaming``: the same checks and summaries on arriving rows.
* ``tabaudit.Audit``: a fluent, immutable wrapper for interactive checks.

``python -m tabaudit list`` lists the jobs; ``python -m tabaudit <job>
<data_dir> [--output PATH]`` runs one.
"""

from tabaudit.audit import Audit

__all__ = ["Audit"]
