"""Structured Streaming jobs over landed messages and events.

Every job keeps its progress in a checkpoint below the shared work folder
and writes each micro-batch to a folder named by its batch id, overwriting
on replay, so a restarted query neither loses nor repeats output.  Source
offsets are committed only after the batch's output is written.
"""
