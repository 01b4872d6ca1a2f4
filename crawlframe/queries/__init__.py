"""Built-in jobs that run on a directory of crawl tables. Each job takes `(spark, data_dir)`.

Jobs that write data also accept a `folder`. It defaults to a new directory under `spark.checkpoint.dir`,
which is retained for the lifetime of the application.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from crawlframe.queries import (
    archiving,
    crawling,
    learning,
    linking,
    monitoring,
    parsing,
    queueing,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in (
            crawling,
            queueing,
            parsing,
            archiving,
            monitoring,
            linking,
            learning,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
