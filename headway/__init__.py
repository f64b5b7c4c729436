"""headway: transit fleet analytics on Spark.

Stores realtime vehicle positions in weekly partitions, loads and checks
regional schedules, answers fleet, route and stop questions as DataFrames,
and archives and audits old weeks of position history.
"""

__version__ = "0.1.0"
