"""Output sinks. Every sink supports safely retrying a write after a failure."""
