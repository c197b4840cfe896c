"""postwave: social-media activity analytics on Spark.

Raw post messages (from a message topic or landed tables) are decoded into one
normalised post per record, counted per platform and five-minute event-time
bucket, merged into a stored rollup and queried by time range.  Every step is a
DataFrame -> DataFrame function built from Spark's own expressions, so the same
code runs in batch jobs and inside Structured Streaming micro-batches.
"""

PLATFORMS = ("twitter", "facebook", "youtube", "instagram")
BUCKET_SECONDS = 300
