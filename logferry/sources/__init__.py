"""Readers: topic tables or Kafka, text files, catalog tables, JDBC and keyed tables."""
