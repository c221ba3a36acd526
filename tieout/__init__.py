"""Reconcile detail ledgers against their control totals on Spark.

The generic operators are exported here. The utility billing model built on them lives in
:mod:`tieout.plans`, and ``python -m tieout --help`` lists every runnable job and report.
"""

from tieout.operators.repair import Side, tie_out, zero_out

__all__ = ["Side", "tie_out", "zero_out"]
