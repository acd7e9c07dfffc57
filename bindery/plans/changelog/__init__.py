"""Change data capture (CDC) pipeline: bronze events, validated silver tables and monitoring."""
