"""Input readers with explicit schemas, and persistent tables for job output."""
