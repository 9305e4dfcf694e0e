"""Session-to-purchase analytics for a web shop's clickstream, on Apache Spark."""
