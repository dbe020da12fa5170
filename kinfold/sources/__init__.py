"""Input tables and working storage."""

from kinfold.sources.tables import TableSource
from kinfold.sources.storage import LayerStore, checkpoint_root

__all__ = ["TableSource", "LayerStore", "checkpoint_root"]
