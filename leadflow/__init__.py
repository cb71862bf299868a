"""leadflow: marketing -> CRM -> delivery analytics as composable Spark DataFrame functions.

Raw (bronze) advertising, CRM and project tables are read with fixed schemas,
cleaned into silver tables and summarised into gold tables and KPIs. Every
operator is a function from DataFrames to a DataFrame built from Spark's own
operators, so Catalyst plans, prunes and pushes down the whole chain.

Layout: ``sources`` (readers and sinks), ``functions`` (column rules),
``operators`` (DataFrame -> DataFrame building blocks), ``plans`` (jobs over a
folder of raw tables), ``streaming`` (Structured Streaming jobs) and ``cli``
(``python -m leadflow``).
"""

__version__ = "0.1.0"
