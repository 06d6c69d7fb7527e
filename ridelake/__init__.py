"""ridelake: taxi-trip analytics on Spark.

Lands monthly trip feeds, cleans and deduplicates trips, finds the best-tipped
trips of each quarter and the fastest trips of each calendar hour, promotes
those winners through staging into serving summaries and histories, and
answers lookups over the summaries as JSON. Every step is a Spark DataFrame
job; nothing is collected to the driver except small metadata.
"""

__version__ = "0.1.0"
