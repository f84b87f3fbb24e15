"""Load, validate and analyse federal and state court-case metadata on Apache Spark."""
