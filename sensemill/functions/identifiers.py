"""Extract accounts, participant codes and platforms from IDs and file names."""

from __future__ import annotations

from sensemill.functions.expressions import case_when, literal
from sensemill.functions.times import from_epoch_text

IOS = "ios"
ANDROID = "android"


def unwrap_object_id(object_id: str) -> str:
    """Strip the coaching app's ``ObjectId(...)`` wrapper from an account ID."""
    return f"regexp_replace({object_id}, 'ObjectId[(]|[)]', '')"


def extract_participant_code(code: str, pattern: str) -> str:
    """Extract the participant identifier from a code. Return null for testers and malformed codes."""
    return f"regexp_substr({code}, {literal(pattern)})"


def upload_platform(path: str) -> str:
    """Infer the platform from the file extension. Return null if the file is not an upload."""
    return case_when(
        {
            f"endswith({path}, '.db')": literal(IOS),
            f"endswith({path}, '.dbr')": literal(ANDROID),
        }
    )


def extract_android_account(path: str) -> str:
    """Extract the account from an Android file name, ``<epoch ms>_<account>.dbr``."""
    return f"substring_index({_filename_token(path, 2)}, '.', 1)"


def upload_sent_at(platform: str, path: str) -> str:
    """Parse the upload timestamp from the epoch in a file name. iOS names are ``<account>_<epoch s>_mca.db``."""
    ios_ts = from_epoch_text(_filename_token(path, 2), "s")
    android_ts = from_epoch_text(_filename_token(path, 1), "ms")
    return f"if({platform} = '{IOS}', {ios_ts}, {android_ts})"


def _filename_token(path: str, position: int) -> str:
    # Pad so that a missing token is an empty string. Unlike split_part, this avoids a per-row regex.
    padded_name = f"concat(substring_index({path}, '/', -1), '{'_' * position}')"
    return f"substring_index(substring_index({padded_name}, '_', {position}), '_', -1)"
