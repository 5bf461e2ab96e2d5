"""Named, versioned outputs that are published atomically.

Each version of an output is written to a new folder, `<workspace>/<output>/v000001-<tag>`, and is committed once its
marker file exists and the next entry of `<output>/_log` points to it. A job that fails partway therefore leaves the
previous version current, and nothing is ever deleted or overwritten, which also suits object stores. Log entries are
numbered consecutively, so the latest is found by binary search, however many versions a stream has published.
"""

import logging
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

from holdfast.errors import MissingInputError
from holdfast.sources.folders import Folder

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"
VERSION_LOG = "_log"
VERSION_NAME = re.compile(r"v(\d+)-\w+")

_append_lock = Lock()


class Workspace:
    """A folder of versioned outputs shared between jobs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, str(path))

    @contextmanager
    def publish(self, output: str, made_from: Sequence[str] = ()) -> Iterator[Folder]:
        """Yield an empty folder and commit it as the current version of `output` if the block succeeds.

        `made_from` lists the input versions, which later runs use to check whether the output is stale.
        """
        current = self.find(output)
        folder = (
            self.root
            / output
            / f"v{_parse_version_number(current.name) + 1 if current else 1:06d}-{uuid4().hex[:8]}"
        )
        yield folder
        folder.write_text(FINISHED_MARKER, "\n".join(made_from))
        log_folder = self.root / output / VERSION_LOG
        with _append_lock:
            log_folder.write_text(str(_count_entries(log_folder) + 1), folder.name)
        log.info("Published %s", folder.path)

    def find(self, output: str) -> Folder | None:
        """Return the current version of an output, or None if it has no finished version."""
        return next(
            (
                folder
                for folder in self._newest_first(output)
                if (folder / FINISHED_MARKER).exists()
            ),
            None,
        )

    def latest(self, output: str) -> Folder:
        """Return the current version of an output, or raise `MissingInputError` if there is none."""
        folder = self.find(output)
        if folder is None:
            raise MissingInputError(
                f"No finished '{output}' in {self.root.path}; run the job that writes it first"
            )
        return folder

    def up_to_date(self, output: str, input_versions: Sequence[str]) -> Folder | None:
        """Return the current version of an output if all its recorded inputs are in `input_versions`, else None."""
        folder = self.find(output)
        return (
            folder
            if folder
            and set(folder.read_text(FINISHED_MARKER).split()) <= set(input_versions)
            else None
        )

    def _newest_first(self, output: str) -> Iterator[Folder]:
        """Yield the version in the latest log entry, then all versions, newest first.

        The directory listing is a lazy fallback, needed only if that entry is missing or partially written.
        """
        output_folder = self.root / output
        with _append_lock:
            last_entry = _count_entries(output_folder / VERSION_LOG)
        if last_entry:
            yield output_folder / (output_folder / VERSION_LOG).read_text(
                str(last_entry)
            )
        for name in sorted(
            filter(VERSION_NAME.fullmatch, output_folder.children()),
            key=_parse_version_number,
            reverse=True,
        ):
            yield output_folder / name


def _parse_version_number(version: str) -> int:
    return int(VERSION_NAME.fullmatch(version)[1])


def _count_entries(log_folder: Folder) -> int:
    def is_missing(entry_number: int) -> bool:
        return not (log_folder / str(entry_number)).exists()

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
