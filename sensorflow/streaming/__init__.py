"""Structured Streaming forms of the jobs: file and topic sources, stateful
processors with checkpointed state, and exactly-once sinks."""
