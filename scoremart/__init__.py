"""scoremart: student-assessment analytics on Apache Spark.

The library turns enrolment and submission records into reporting marts
(mean scores per enrolment, pass rates per module presentation, difficulty
ratings per assessment), publishes them to a warehouse as atomic full
refreshes, and adds the surrounding ingest, quality, incremental and
streaming jobs. Every job is a DataFrame plan; the caller owns the session.
"""

import sys

__all__ = ["session", "tables"]


def _ship_functions_by_value() -> None:
    """Send this package's task functions to executors inside the task itself.

    Functions run in Python tasks (``mapInPandas``) are pickled by value, so
    executors need no copy of the package on their import path.
    """
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_functions_by_value()
