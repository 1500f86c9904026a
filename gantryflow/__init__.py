"""Batch and streaming analytics for motorway plate cameras on Apache Spark.

Glossary:

sighting
    One camera record: plate, gate, lane, time and country. Any field may be null and rows
    may be duplicated.
read
    A distinct (plate, gate, seen_at). A plate's reads are ordered by time, then gate.
step
    Two consecutive reads of a plate.
segment
    A directed stretch of road from an entry gate to an exit gate. A gate is the entry of at
    most one segment.
pair
    The first and last sighting of a plate at either gate of a segment within a window or a
    day, plus the sighting count. A pair is complete if it has exactly two sightings.
passage
    A step from a segment's entry gate to its exit gate that takes 1 to 1199 seconds.
trip
    A session of a plate's reads, ended by a twenty-minute inactivity gap.
"""

__version__ = "0.1.0"
