"""wayline: delivery and fleet analytics as Spark DataFrame jobs.

The package validates the raw tables of a road-freight operator, builds audited
marts for service levels, profitability and vehicle reliability, summarises and
ranks them, tests hypotheses with distributed regression, scores follow-up
actions and publishes reconciled results.

Layout:

* ``sources``   reading the raw tables, parsing the text maintenance log,
  manifests, fingerprints and file sinks.
* ``functions`` column-level helpers (local calendars, minute arithmetic,
  NULL-safe ratios) and small driver-side numerics for p-values.
* ``operators`` generic DataFrame operators: rule findings, interval checks,
  profiling, ranking, closed-form tests and distributed model fitting.
* ``plans``     the logistics layer: contracts, marts, summaries, checks,
  audits, studies, decisions and the end-to-end jobs.
"""

import sys

from pyspark import cloudpickle

from wayline.session import build_session, shared_dir

# Functions that run inside Python workers (pandas UDFs, per-partition model
# sums) are shipped with the task by value, so executors need no copy of this
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "shared_dir"]
