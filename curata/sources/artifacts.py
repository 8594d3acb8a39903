"""A Spark data source of model files: one row per file with its size and digest."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Endings of the files that make up a model.
ENDINGS = (".safetensors", ".bin", ".json", ".model", ".py")
#: Bytes that are read at a time, so a file of any size needs no more memory.
BLOCK = 4 << 20


@dataclass
class ModelFile(InputPartition):
    """One file, read by one task."""

    path: str
    size: int


class ArtifactReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def open_root(self):
        from pyarrow import fs

        return fs.FileSystem.from_uri(self.root)

    def partitions(self) -> list[ModelFile]:
        from pyarrow import fs

        system, folder = self.open_root()
        found = system.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
        # without files Spark still reads one partition
        return [ModelFile(f.path, f.size) for f in found if f.is_file and f.path.endswith(ENDINGS)] or [ModelFile("", 0)]

    def read(self, partition: ModelFile) -> Iterator[tuple]:
        if partition.path:
            system, folder = self.open_root()
            digest = hashlib.sha256()
            with system.open_input_stream(partition.path) as stream:
                while block := stream.read(BLOCK):
                    digest.update(block)
            yield partition.path[len(folder.rstrip("/")) + 1:], partition.size, digest.hexdigest()


class ArtifactSource(DataSource):
    """Files under a folder, at any depth; ``load`` takes a path or URI that pyarrow can open."""

    @classmethod
    def name(cls) -> str:
        return "model_artifacts"

    def schema(self) -> str:
        return "path string, size long, sha256 string"

    def reader(self, schema) -> ArtifactReader:
        return ArtifactReader(self.options["path"])


# the task code travels with the job, so workers need not have this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
