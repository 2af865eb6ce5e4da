"""Shared utilities for running, draining and replaying streaming jobs and managing their state."""
