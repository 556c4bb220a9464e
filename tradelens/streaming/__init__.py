"""Structured Streaming versions of the loads and reports.

Feed and log lines arrive as files in a landing folder. Appending jobs use
the file sink, which with its checkpoint commits each micro-batch exactly
once. Stateful jobs keep their state in the streaming aggregation and emit
changed rows per micro-batch to a change log keyed by batch id; a replayed
batch rewrites its own folder, so restarts neither lose nor double rows.
"""
