"""Many Parquet tables of different columns, written by one Spark job."""

from __future__ import annotations

import concurrent.futures as cf
import re
import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

#: Bytes that a task gathers before it writes them as one row group.
GROUP_BYTES = 64 << 20


def _open(root: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "/", root))


def _table(names: list[str], values: pa.ListArray) -> pa.Table:
    """A table of the rows in `values`, each a list with the texts of all columns."""
    cells = values.flatten()
    return pa.table([cells.take(pa.array(np.arange(n, len(cells), len(names)))) for n in range(len(names))], names=names)


def _clear(rows: DataFrame, root: str) -> None:
    """Leave no rows in those folders of `rows` that exist."""
    store, base = _open(root)
    there = [(info.base_name,) for info in store.get_file_info(FileSelector(base, allow_not_found=True))]
    if not there:
        return
    spark = rows.sparkSession
    old = rows.join(F.broadcast(spark.createDataFrame(there, "folder string")), "folder").select("folder", "names").distinct()

    def clear(row) -> None:
        empty = spark.range(0).select(*[F.lit("").alias(name) for name in row.names])
        empty.write.mode("overwrite").parquet(f"{root}/{row.folder}")

    with cf.ThreadPoolExecutor(8) as pool:
        list(pool.map(clear, old.collect()))


def write_folders(rows: DataFrame, root: str) -> None:
    """Write <root>/<folder> as a table with text columns of its own for each folder of `rows`, in place of what it held.

    rows: folder, names (of the folder's columns, equal in all its rows) and values, in the same
    order. Large folders are shared out over tasks, and a task holds GROUP_BYTES of one at a time.
    """
    _clear(rows, root)
    write_id, group_bytes = uuid.uuid4().hex, GROUP_BYTES

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(root)
        task = TaskContext.get()
        runs = ((folder, batch, n) for batch in batches for n, folder in enumerate(batch.column("folder").to_pylist()))
        for folder, places in groupby(runs, key=lambda run: run[0]):
            store.create_dir(f"{base}/{folder}")
            unfinished = f"{base}/{folder}/_{write_id}-{task.taskAttemptId()}"  # hidden from readers
            writer, tables = None, []
            with store.open_output_stream(unfinished) as file:
                for _, part in groupby(places, key=lambda run: id(run[1])):
                    _, batch, first = next(part)
                    some = batch.slice(first, 1 + sum(1 for _ in part))
                    tables.append(_table(some.column("names")[0].as_py(), some.column("values")))
                    writer = writer or pq.ParquetWriter(file, tables[0].schema)
                    if sum(table.nbytes for table in tables) > group_bytes:
                        writer.write_table(pa.concat_tables(tables))
                        tables = []
                if tables:
                    writer.write_table(pa.concat_tables(tables))
                writer.close()
            # A task that is tried again writes the same files.
            store.move(unfinished, f"{base}/{folder}/part-{task.partitionId():05d}-{write_id}.parquet")
        yield from ()

    spread = F.xxhash64("values")  # so that several tasks share a large folder
    (rows.select("folder", "names", "values").repartitionByRange("folder", spread).sortWithinPartitions("folder")
     .mapInArrow(write, "done boolean").collect())


class _Part:
    """One new file of a folder. Readers see it once it is closed."""

    def __init__(self, store: FileSystem, folder: str, name: str, hidden: str):
        store.create_dir(folder)
        self.store, self.final, self.unfinished = store, f"{folder}/{name}", f"{folder}/_{hidden}"
        self.file, self.writer, self.tables = store.open_output_stream(self.unfinished), None, []

    def add(self, table: pa.Table) -> None:
        self.writer = self.writer or pq.ParquetWriter(self.file, table.schema)
        self.tables.append(table)
        if sum(table.nbytes for table in self.tables) > GROUP_BYTES:
            self.flush()

    def flush(self) -> None:
        if self.tables:
            self.writer.write_table(pa.concat_tables(self.tables))
            self.tables = []

    def close(self) -> None:
        self.flush()
        self.writer.close()
        self.file.close()
        self.store.move(self.unfinished, self.final)


def load_writer(root: str, columns: list[str], layouts: dict[int, list[int]]):
    """A function for mapInArrow that writes the rows of many loads, each into folders of its own.

    rows: file_id (rows of one load follow each other), layout, c0, c1, ... for `columns`, the paths
    archive and zone under `root` (null for none), masked_names and masked, the texts that stand in
    place of those columns in the zone, and user_name and time_stamp, which are added there.
    """
    write_id = uuid.uuid4().hex

    def table(part: pa.RecordBatch, zone: bool) -> pa.Table:
        places = layouts[part.column("layout")[0].as_py()]
        found = {columns[n]: part.column(f"c{n}") for n in places}
        if zone:
            names, cells = part.column("masked_names")[0].as_py() or [], part.column("masked").flatten()
            found |= {name: cells.take(pa.array(np.arange(n, len(cells), len(names)))) for n, name in enumerate(names)}
            found |= {name: part.column(name) for name in ("user_name", "time_stamp")}
        return pa.table(list(found.values()), names=list(found))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(root)
        task, load, run, count = TaskContext.get(), None, -1, 0
        parts: dict[str, _Part] = {}
        for batch in batches:
            loads = batch.column("file_id").to_numpy()
            edges = [0, *(np.flatnonzero(loads[1:] != loads[:-1]) + 1).tolist(), len(loads)] if len(loads) else []
            for first, end in zip(edges, edges[1:]):
                rows = batch.slice(first, end - first)
                if loads[first] != load:
                    for part in parts.values():
                        part.close()
                    load, run, parts = loads[first], run + 1, {}
                    for place in ("archive", "zone"):
                        if folder := rows.column(place)[0].as_py():
                            parts[place] = _Part(store, f"{base}/{folder}", f"part-{task.partitionId():05d}-{run}-{write_id}.parquet",
                                                 f"{write_id}-{task.taskAttemptId()}-{run}")
                for place, part in parts.items():
                    part.add(table(rows, place == "zone"))
                count += rows.num_rows
        for part in parts.values():
            part.close()
        yield pa.RecordBatch.from_arrays([pa.array([count], pa.int64())], names=["written"])

    return write


def write_empty(rows: DataFrame, root: str) -> None:
    """Write a table without rows in each folder of `rows` (folder, names, types)."""
    kinds = {row.kind: to_arrow_type(DataType.fromDDL(row.kind))
             for row in rows.select(F.explode("types").alias("kind")).distinct().collect()}

    def write(some: Iterator) -> None:
        store, base = _open(root)
        for row in some:
            schema = pa.schema([(name, kinds[kind]) for name, kind in zip(row.names, row.types, strict=True)])
            store.create_dir(f"{base}/{row.folder}")
            with store.open_output_stream(f"{base}/{row.folder}/part-empty.parquet") as file:
                pq.write_table(schema.empty_table(), file)

    rows.foreachPartition(write)


def stored_folders(folders: DataFrame, root: str) -> DataFrame:
    """Those of `folders` (one column of paths under `root`) that hold Parquet files."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(root)
        for batch in batches:
            there = [folder for folder in batch.column(0).to_pylist() if any(
                info.base_name.endswith(".parquet") for info in store.get_file_info(FileSelector(f"{base}/{folder}", allow_not_found=True)))]
            yield pa.RecordBatch.from_arrays([pa.array(there, pa.string())], names=["folder"])

    return folders.mapInArrow(look, "folder string")
