"""Data quality audits that check stored tables for constraints a database would normally enforce."""
