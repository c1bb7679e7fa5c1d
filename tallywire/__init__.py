"""Network performance analytics on Spark: computes KPIs, reports and alarms from device counters."""

__version__ = "0.1.0"
