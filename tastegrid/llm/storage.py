"""Helpers for binary files that tasks write and read in a shared folder.

Each file name is unique to its task attempt, and a file is valid only once it is listed in the folder's
manifest, a Parquet table committed by Spark. Orphaned files from a lost executor are never read.
"""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tastegrid.sources import files


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every machine."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its URI. Raise `FileExistsError` if it already has a manifest."""
    file_system, manifest = files.resolve_hadoop_path(spark, manifest_path(folder))
    if file_system.exists(manifest):
        raise FileExistsError(f"{folder} already holds a manifest")
    file_system.mkdirs(manifest.getParent())
    return qualify_path(spark, folder)


def manifest_path(folder: str) -> str:
    return f"{folder}/manifest"


def generate_unique_name(suffix: str) -> str:
    return f"{uuid.uuid4().hex}{suffix}"


def create(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=2**20)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access, so that `read_at(size, offset)` fetches only the requested bytes."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
