"""Continuous versions of the ingest, decode, audit, snapshot, interval,
window-mean, keyed storage and control jobs.  Each job reads a stored table as a stream
(new files are new input), keeps its progress and state in a checkpoint under
the shared working folder, and survives stop and restart without losing or
repeating output."""

__all__ = [
    
    
    
]
