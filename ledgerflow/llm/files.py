"""Files of the library's own formats in the shared work folder."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import NativeFile, fs


def arrow_name(folder: str) -> str:
    """Spark's names for S3 as Arrow knows them."""
    return re.sub("^s3[an]://", "s3://", folder)


def create(folder: str, ending: str) -> tuple[str, NativeFile]:
    """Open a new file under a name of its own and return both.

    A task that is run again writes another file, and only files named in the
    table that Spark committed count, so a lost executor leaves no half file
    in use.
    """
    system, path = fs.FileSystem.from_uri(arrow_name(folder))
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{ending}"
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> NativeFile:
    system, path = fs.FileSystem.from_uri(arrow_name(folder))
    return system.open_input_file(f"{path}/{name}")


def read_part(folder: str) -> pa.Table:
    """All rows that Spark wrote to one folder of Parquet files."""
    from pyarrow.parquet import ParquetFile

    system, path = fs.FileSystem.from_uri(arrow_name(folder))
    files = sorted(file.path for file in system.get_file_info(fs.FileSelector(path)) if file.path.endswith(".parquet"))
    return pa.concat_tables([ParquetFile(system.open_input_file(file)).read() for file in files])
