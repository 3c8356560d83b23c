"""Batch jobs that move readings between the topic, the archive and the stores."""
