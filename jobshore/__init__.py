"""jobshore: a Spark-native job-market data lake.

Raw web pages about job offers, company profiles and employee reviews are
landed with lineage, parsed into a curated attribute store, shaped into a
star-schema warehouse, cleaned, de-duplicated and summarised into report
tables.  Every step is a ``DataFrame -> DataFrame`` function so that Spark
plans, partitions and shuffles the work; ``jobshore.jobs`` wires the steps
to tables stored under a lake root.
"""

__version__ = "0.1.0"
