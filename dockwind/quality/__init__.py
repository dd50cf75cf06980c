"""Declarative data quality checks, quarantine reports and load audits."""
