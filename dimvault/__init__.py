"""dimvault: slowly changing dimensions and a retail star schema on Spark.

The library loads staged batches into Type 1 and Type 2 dimensions, resolves
fact rows against them, and serves current-state, history, audit and star
reports. Every load is a pure DataFrame transformation; the batch runners in
``dimvault.plans`` publish each batch as a new snapshot so that a load shows
completely or not at all and a stopped job resumes where it left off.
"""

__version__ = "0.1.0"
