"""quayside: Spark-native jobs for financial data work.

Every public function takes and returns Spark DataFrames, so steps compose
with ``DataFrame.transform`` and run unchanged from a laptop to a cluster.
Subpackages:

* ``sources``   - reading tables and files, writing reports and quarantines
* ``functions`` - column expressions (dates, numbers, text, arrays)
* ``operators`` - the data operators (feed parsing, reconciliation, trees, ...)
* ``plans``     - whole jobs over a folder of input tables
* ``streaming`` - the same jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
