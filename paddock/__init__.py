"""paddock: motor-racing data pipeline and analytics on Spark.

Loads raw circuits, races, constructors, drivers, results, pit stops, lap times
and qualifying sessions into typed Parquet tables, builds the presentation
race-results and standings tables, and answers season, lap and pit analytics
with DataFrame plans that Catalyst optimises and Spark distributes.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers on executors
    run the UDFs without the package being installed there."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
