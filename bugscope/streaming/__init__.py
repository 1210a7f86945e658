"""Structured Streaming versions of the views that must stay current while
bug rows and uploads arrive. Each query keeps its progress and state in a
checkpoint folder, so stopping and restarting it neither loses nor repeats
input."""
