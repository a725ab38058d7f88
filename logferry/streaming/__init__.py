"""Consumer routes as Structured Streaming queries, one checkpoint per consumer group and route."""
