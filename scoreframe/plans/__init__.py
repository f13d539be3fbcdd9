"""The lending jobs, composed from the sources, operators and learners."""
