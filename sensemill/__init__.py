"""Spark jobs for smartphone-sensing studies: ingest phone uploads and surveys, and report on data completeness."""

from sensemill.config import StudyConfig
from sensemill.session import build_session
from sensemill.sources.store import StudyStore
from sensemill.sources.study_data import open_study

__all__ = ["StudyConfig", "StudyStore", "build_session", "open_study"]
