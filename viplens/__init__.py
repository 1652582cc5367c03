"""viplens: member analytics for a video site's user-behaviour log, on Spark.

The log arrives as Kafka-style records whose payload is one tab-separated
user action. The library validates and cleanses those records, resolves IPs
to regions, counts new paid members and activity per day and region, and
raises alerts on non-members who keep opening the order page. Every job is a
DataFrame plan, so the same operators run on a landed table and, through
Structured Streaming, on the live topic.
"""

__version__ = "0.1.0"
