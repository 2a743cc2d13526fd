"""Load mail delivery events with Spark and report on what happened to each message."""

__version__ = "0.1.0"
