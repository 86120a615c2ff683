"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames. Long operators keep
their intermediate tables in the shared folder that ``spark.checkpoint.dir``
names, so a lost executor costs a retried task and nothing else.
"""
