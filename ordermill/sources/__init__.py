"""Schemas and readers for the source tables and feeds."""

from ordermill.sources.drop_folder import DropFolder
from ordermill.sources.reader import Load, Sources
from ordermill.sources.second_source import SecondSource

__all__ = ["DropFolder", "Load", "SecondSource", "Sources"]
