"""fieldlens: Spark-native analytics for co-authorship networks, publication
catalogues, regional surveillance of daily counts, model monitoring and
classifier fairness audits.

Every operator is a ``DataFrame -> DataFrame`` transformation whose keys,
rules and thresholds are arguments, so one call handles many egos, models,
series or regions at once.  ``fieldlens.plans`` wires the operators to the
twelve raw input tables; ``fieldlens.streaming`` maintains three of the
outputs incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
