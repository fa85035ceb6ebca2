"""Binary files that tasks write and read by URI, on a file system shared by all executors."""

from __future__ import annotations

import re
import uuid

import pyarrow.fs as pafs
from pyspark.sql import SparkSession

from retail_lifecycle.sources.stages import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A URI for a new folder under the cluster's shared checkpoint folder."""
    return f"{shared_folder(spark)}/{name}/{uuid.uuid4().hex}"


def _of(uri: str) -> tuple[pafs.FileSystem, str]:
    uri = re.sub("^file:/(?!//)/?", "file:///", uri)
    return pafs.FileSystem.from_uri(uri) if ":" in uri else (pafs.LocalFileSystem(), uri)


def create(folder: str, suffix: str):
    """A stream to a file that no other attempt of a task writes to, and the file's URI."""
    system, path = _of(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return system.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"


def open_file(uri: str):
    """A seekable file; ``read_at(length, offset)`` fetches one range."""
    system, path = _of(uri)
    return system.open_input_file(path)
