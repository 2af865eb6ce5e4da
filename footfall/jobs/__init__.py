"""Streaming jobs.

Each function takes its input streams, an output folder and a checkpoint folder, and returns an
unstarted `Job`. Jobs whose feed has a line format accept raw lines or typed records. Malformed
lines go to the `quarantine` output, or fail the job if `strict` is set. `delay` is the watermark
delay: how far an event may lag the latest event and still be guaranteed to be processed.
"""
