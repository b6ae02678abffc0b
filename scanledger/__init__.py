"""Apache Spark analytics for an imaging service: patient timelines, report turnaround and supporting jobs."""

__version__ = "0.1.0"
