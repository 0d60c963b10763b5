"""Data quality: declarative checks, audit logging and diagnostic reports."""
