"""weft: text co-occurrence, flight-delay modelling, topic classification and
specimen mixture models, written as Spark DataFrame jobs.

Subpackages:

* ``weft.sources``   -- typed readers for raw line formats, with quarantine
* ``weft.functions`` -- Column expressions (tokenisers, set metrics, bins)
* ``weft.operators`` -- DataFrame-to-DataFrame operators and estimators
* ``weft.plans``     -- named queries and jobs over a folder of Parquet tables
* ``weft.streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
