"""Data quality: declarative tests, failure reports, freshness, integrity and feed health."""
