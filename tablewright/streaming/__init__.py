"""Checkpointed file streams that run the load jobs per micro-batch."""
