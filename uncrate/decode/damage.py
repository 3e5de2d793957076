"""Reason codes and the exception for corrupt input found during a scan."""

from __future__ import annotations

BAD_ARCHIVE = "bad_archive"
BAD_MEMBER = "bad_member"
NOT_DICOM = "not_dicom"
BAD_DICOM = "bad_dicom"


class DamagedInput(Exception):
    """Raised when input cannot be decoded. Storage errors propagate instead, so that Spark retries the task."""

    def __init__(self, reason: str, detail: object):
        super().__init__(reason, str(detail))
        self.reason, self.detail = reason, str(detail)

    def __str__(self) -> str:
        return f"{self.reason}: {self.detail}"
