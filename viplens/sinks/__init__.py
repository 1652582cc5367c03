"""Output tables that are safe to replay: keyed changelogs and snapshots."""
from viplens.sinks.snapshots import Snapshots

__all__ = ["Snapshots"]
