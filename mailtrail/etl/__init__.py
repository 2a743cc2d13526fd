"""ETL jobs that load the landing area as flat records into files, a database or the event table."""

from mailtrail.etl.incremental import load_into_log
from mailtrail.etl.publishing import publish

__all__ = [
    "load_into_log",
    "publish",
]
