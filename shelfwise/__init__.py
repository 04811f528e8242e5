"""shelfwise: retail demand, inventory and profit analytics as Spark DataFrame operators.

Operators take and return DataFrames and leave planning to Catalyst; jobs in
``shelfwise.plans`` chain them and write their outputs; ``shelfwise.streaming``
holds the Structured Streaming jobs.
"""

__all__ = ["session"]
