"""Binary file I/O for Spark tasks, in a directory shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def part_file_name(file_index: int, suffix: str) -> str:
    """Build a part file name for the current task. Names sort by partition, then ``file_index``.

    Names are unique per task attempt, so the table that Spark commits for one attempt never
    references another attempt's files. Files not listed in any committed table are orphans.
    """
    task = TaskContext.get()
    return (
        f"part-{task.partitionId():08d}-{file_index:06d}-{task.taskAttemptId()}{suffix}"
    )


@contextmanager
def creating(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is moved to ``uri`` on success."""
    filesystem, path = _resolve_uri(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


@contextmanager
def reading(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a random-access file. A ``ValueError`` in the block is re-raised with the URI."""
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except ValueError as error:
            raise ValueError(f"{uri}: {error}") from error


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (with a scheme, but unescaped) to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
