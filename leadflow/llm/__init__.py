"""Preparing text corpora for training language models.

One module per operation; each works on any DataFrame with the columns it
names and leaves the work to Spark's partitions and shuffles. ``queries`` runs
them over a folder of tables. Intermediate tables go to the folder the cluster
names in ``spark.checkpoint.dir``.
"""
