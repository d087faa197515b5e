"""Feed ingestion, curation, publication and chat delivery as Spark jobs."""

from feedflow.session import get_session, prepare

__all__ = ["get_session", "prepare"]
__version__ = "0.1.0"
