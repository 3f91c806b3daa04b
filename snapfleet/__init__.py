"""Backups, restores, retention and backup analytics for a fleet of database servers, on Spark."""

import sys

from pyspark import cloudpickle

from snapfleet.sources.fleet import Fleet
from snapfleet.sources.folder_repository import FolderRepository
from snapfleet.sources.repository import Repository
from snapfleet.sources.storage import Storage

__all__ = ["Fleet", "FolderRepository", "Repository", "Storage"]
__version__ = "0.1.0"

# Pickle the Python helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
