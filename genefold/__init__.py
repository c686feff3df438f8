"""genefold: gene annotation and expression-matrix jobs on Apache Spark.

The package turns landed annotation payloads, catalog snapshots and count
matrices into typed tables and reports.  Every job is a lazy DataFrame plan:
sources read Parquet with explicit schemas, operators are composable
DataFrame -> DataFrame transformations, plans wire them into the reports, and
streaming holds the incremental (Structured Streaming) variants.
"""

import sys

from pyspark import cloudpickle

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

# The grouped-pandas steps (pairwise distance blocks, linkage) run genefold
# functions in Python workers.  Shipping the package's functions by value
# means executors need neither an installed copy nor a particular working
# directory to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
