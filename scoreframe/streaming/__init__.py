"""Structured Streaming jobs for incoming requests, uploads and payments."""
