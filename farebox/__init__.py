"""farebox: trip-record analytics on Spark.

Typed ingestion of monthly trip files, table layouts, a star-schema model
(staging views, a zone dimension, trip facts and a monthly revenue mart),
parameterised trip questions and streaming ride metrics, all expressed with
the DataFrame and Spark SQL APIs so that Catalyst plans every step.
"""

__version__ = "0.1.0"
