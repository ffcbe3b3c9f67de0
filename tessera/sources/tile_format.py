"""A folder of tile files as a Spark data source.

    register_tile_format(spark)
    tiles.write.format("map_tiles").mode("append").save(folder)       # path, tile
    spark.read.format("map_tiles").load(folder)                       # values of cells

Tasks write to a folder of their own, and files take their places only when
all tasks are done, so a write that fails leaves none behind.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.functions.decoding import heatmap_cells, int_array_cells
from tessera.session import ship_package

CELL_VALUES = "format string, period string, zoom int, x int, y int, cell int, bucket long, value double"
#: About how many compressed bytes one task reads.
TASK_BYTES = 4_000_000


def register_tile_format(spark: SparkSession) -> None:
    """Make the format `map_tiles` known to a session."""
    ship_package(spark)
    spark.dataSource.register(TileFolder)


class TileFolder(DataSource):
    """Tiles as gzipped files `<...>/<period>/<format>-<zoom>-<x>-<y>.pbf`, of format intArray or heatmap."""

    @classmethod
    def name(cls) -> str:
        return "map_tiles"

    def schema(self) -> str:
        return CELL_VALUES

    def reader(self, schema: StructType) -> DataSourceReader:
        return TileReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("map_tiles replaces single tiles: use mode append")
        return TileWriter(self.options["path"])


@dataclass
class Written(WriterCommitMessage):
    """Files that one task wrote under its own folder."""

    folder: str
    paths: list[str]


class TileWriter(DataSourceArrowWriter):
    """Writes rows of `path` and `tile`; a tile that exists already is replaced."""

    def __init__(self, root: str):
        self.root, self.staging = root, f".writing-{uuid.uuid4().hex}"
        files, base = pafs.FileSystem.from_uri(root)
        files.create_dir(f"{base}/{self.staging}")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        files, base = pafs.FileSystem.from_uri(self.root)
        folder, done, made = f"{base}/{self.staging}/{uuid.uuid4().hex}", [], set()
        for batch in iterator:
            for path, tile in zip(batch["path"], batch["tile"]):
                target = f"{folder}/{path.as_py()}"
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    # Not recursive: a task that outlives a failed write can't bring the removed folder back.
                    at = f"{base}/{self.staging}"
                    for name in parent[len(at) + 1 :].split("/"):
                        at = f"{at}/{name}"
                        files.create_dir(at, recursive=False)
                    made.add(parent)
                with files.open_output_stream(target, compression=None) as out:
                    out.write(gzip.compress(tile.as_py(), mtime=0))
                done.append(path.as_py())
        return Written(folder, done)

    def commit(self, messages: list[Written | None]) -> None:
        files, base = pafs.FileSystem.from_uri(self.root)
        moves = [(f"{m.folder}/{path}", f"{base}/{path}") for m in messages if m for path in m.paths]
        for parent in {target.rsplit("/", 1)[0] for _, target in moves}:
            files.create_dir(parent)
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda move: files.move(*move), moves))
        self._clear(files, base)

    def abort(self, messages: list[Written | None]) -> None:
        self._clear(*pafs.FileSystem.from_uri(self.root))

    def _clear(self, files: pafs.FileSystem, base: str) -> None:
        """Remove the folder that this write made for its tasks."""
        for attempt in range(5):  # a task that still writes can add a file while the folder is removed
            if files.get_file_info(f"{base}/{self.staging}").type != pafs.FileType.Directory:
                break
            try:
                files.delete_dir(f"{base}/{self.staging}")
            except OSError:
                if attempt == 4:
                    raise


class TileReader(DataSourceReader):
    """Reads the values of all tiles that aren't 0: one row per file, cell and time bucket."""

    def __init__(self, root: str, schema: StructType):
        self.root, self.types = root, to_arrow_schema(schema)

    def partitions(self) -> list[InputPartition]:
        files, base = pafs.FileSystem.from_uri(self.root)
        found = files.get_file_info(pafs.FileSelector(base, recursive=True))
        tasks, size = [[]], 0
        for info in sorted(found, key=lambda f: f.path):
            if info.type == pafs.FileType.File and info.path.endswith(".pbf") and "/.writing-" not in info.path:
                if tasks[-1] and size + info.size > TASK_BYTES:
                    tasks.append([])
                    size = 0
                tasks[-1].append(info.path)
                size += info.size
        return [InputPartition(paths) for paths in tasks]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        files, _ = pafs.FileSystem.from_uri(self.root)
        for path in partition.value:
            with files.open_input_stream(path, compression=None) as data:
                tile = data.read()
            *_, period, name = path.split("/")
            kind, zoom, x, y = name.removesuffix(".pbf").split("-")
            cells = int_array_cells(tile) if kind == "intArray" else heatmap_cells(tile)
            cells = cells[cells["value"] != 0].assign(format=kind, period=period, zoom=int(zoom), x=int(x), y=int(y))
            yield from pa.Table.from_pandas(cells[self.types.names], self.types, preserve_index=False).to_batches(100_000)
