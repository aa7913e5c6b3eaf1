"""brewlake: a layered brewery data lake on Spark.

Raw API page responses become dated bronze snapshots, bronze is conformed to
a location-partitioned silver layer, and gold reports count breweries by
type, city, state and state with type.  Every step is a DataFrame
transformation, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
