"""txclock: Ethereum transaction inclusion timing and MEV bundle classification on Spark.

Captured mempool sightings, block heads, block bodies and bundle feed polls are
turned into a timing table (when each mined transaction arrived, when it was
included, how long it waited, whether it bypassed the public mempool) and a
bundle table (sandwich / frontrun / backrun / other), with reports on top.
Everything is a DataFrame-in, DataFrame-out function; batch jobs and
Structured Streaming jobs share the same column expressions.
"""

__version__ = "0.1.0"
