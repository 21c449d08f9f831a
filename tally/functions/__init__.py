"""Column expressions shared by the jobs: tokenisers, feed parsing, rating checks, Kafka payloads."""
