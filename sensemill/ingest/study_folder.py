"""Ingest a raw study folder with the following layout.

::

    ema/<version>.csv                               one per questionnaire version
    mongo_export/<table>.csv                        one per coaching app table
    phone/<account>/<account>_<epoch s>_mca.db      iOS uploads
    phone/<account>/<epoch ms>_<account>.dbr        Android uploads
"""

from __future__ import annotations

from collections.abc import Iterable

from sensemill.ingest.exports import load_coaching_exports, load_survey_exports
from sensemill.ingest.phone import ingest_uploads
from sensemill.schemas import resolve_sensors
from sensemill.session import run_concurrently
from sensemill.sources.filesystem import Folder
from sensemill.sources.store import StudyStore
from sensemill.sources.uploads import PHONE_FOLDER, Uploads, list_files

SURVEY_FOLDER = "ema"
COACHING_FOLDER = "mongo_export"


def ingest_study_folder(
    store: StudyStore,
    raw_folder: str,
    sensors: Iterable[str] | None = None,
    finished: Uploads | None = None,
) -> None:
    """Append new uploads to the sensor tables and overwrite the survey and coaching tables.

    See :func:`sensemill.ingest.phone.ingest_uploads` for ``sensors`` and ``finished``.
    """
    selected_sensors = resolve_sensors(sensors)
    root = Folder(store.spark, raw_folder)
    if missing := [
        name
        for name in (SURVEY_FOLDER, COACHING_FOLDER, PHONE_FOLDER)
        if not root.has_folder(name)
    ]:
        raise ValueError(f"The study folder {raw_folder} lacks {missing}")
    steps = [
        lambda: ingest_uploads(
            store, list_files(store.spark, raw_folder), selected_sensors, finished
        ),
        lambda: load_survey_exports(store, root / SURVEY_FOLDER),
        lambda: load_coaching_exports(store, root / COACHING_FOLDER),
    ]
    run_concurrently(store.spark, lambda step: step(), steps)
