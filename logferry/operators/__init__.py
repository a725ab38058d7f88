"""DataFrame-to-DataFrame jobs over topic records, log lines, keyed cells and warehouse rows."""
