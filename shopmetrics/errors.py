"""Error handling helpers for jobs that report a Spark failure and continue."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Spark raises PySparkException for classified errors and Py4JJavaError for all others.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, without query plans or stack traces."""
    message = (
        error.java_exception.getMessage()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return next(iter((message or "").strip().splitlines()), type(error).__name__)
