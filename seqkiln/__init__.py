"""seqkiln: Spark jobs that prepare event logs and clinical text for machine learning.

The package turns coded event feeds into frequency-ranked vocabularies and per-patient
sequences of code baskets with day gaps, stores and serves those sequences as shard
datasets, extracts and samples registry tables to CSV, and learns paragraph vectors for
notes and scores them with a logistic classifier.  Every job is expressed with the
DataFrame API so that Catalyst plans it and the work scales with the cluster.

Layout:

* ``functions`` - column expressions: lenient number parsing, rounding, seeded draws,
  distributed dense positions, tokenising and CSV record formatting.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning, vocabularies,
  sequences, sampling, ordering, features, text, evaluation, embeddings).
* ``sources`` - readers and writers: tables, CSV, JDBC, shard datasets and pickles.
* ``plans`` - whole jobs that read the input tables from a folder and run end to end.
* ``streaming`` - Structured Streaming jobs over an arriving event feed.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
