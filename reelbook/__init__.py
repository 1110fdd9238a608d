"""Loading, ranking and analysing a film and television catalogue on Apache Spark."""

from reelbook.sources.catalogue import Catalogue
from reelbook.sources.release import Release

__all__ = ["Catalogue", "Release"]
