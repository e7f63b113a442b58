"""Counts by 64-bit key: shipped between tasks as arrays, stored as sorted arrays, mapped into memory to be read."""

from __future__ import annotations

import posixpath
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sorted distinct keys, a place at which each one occurs, and the sums of the values by key."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(keys)])
    sums = [np.add.reduceat(v[order], first) if len(first) else v for v in values]
    return ordered[first], order[first], sums


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Number of the shard that holds a key: each holds an equal range of all 64-bit keys, in order."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)


def _first_keys(shards: int) -> np.ndarray:
    return np.array([-(-(s << 32) // shards) << 32 for s in range(shards)], np.uint64)


def write_arrays(folder: str, **columns: np.ndarray) -> str:
    """Write arrays of one length to a new file in the shared folder and return its path."""
    system, top = pafs.FileSystem.from_uri(folder)
    system.create_dir(top, recursive=True)
    name = f"{uuid.uuid4().hex}.arrow"
    table = pa.table(columns)
    with system.open_output_stream(posixpath.join(top, name)) as out, pa.ipc.new_file(out, table.schema) as file:
        file.write_table(table)
    return posixpath.join(folder, name)


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory where the file system allows it, else read."""
    system, name = pafs.FileSystem.from_uri(path)
    source = pa.memory_map(name) if isinstance(system, pafs.LocalFileSystem) else system.open_input_file(name)
    table = pa.ipc.open_file(source).read_all()
    return {n: table.column(n).chunk(0).to_numpy() if table.num_rows else np.zeros(0, table.schema.field(n).type.to_pandas_dtype())
            for n in table.column_names}


class SortedArrays:
    """Values by key, in one file of sorted arrays per shard. Only the shard being searched is mapped."""

    def __init__(self, paths: dict[int, str], shards: int):
        self.paths, self.shards = paths, shards

    def find(self, keys: np.ndarray, **defaults) -> dict[str, np.ndarray]:
        """The named values of every key, or their defaults where it is missing."""
        wanted, places = np.unique(keys, return_inverse=True)
        found = {name: np.full(len(wanted), default) for name, default in defaults.items()}
        limits = np.append(np.searchsorted(wanted, _first_keys(self.shards)), len(wanted))
        for shard in np.flatnonzero(np.diff(limits)).tolist():
            if shard not in self.paths:
                continue
            arrays, part = map_arrays(self.paths[shard]), slice(limits[shard], limits[shard + 1])
            at = np.searchsorted(arrays["key"], wanted[part])
            at[at == len(arrays["key"])] = 0
            hit = arrays["key"][at] == wanted[part]
            for name, values in found.items():
                values[part][hit] = arrays[name][at[hit]]
        return {name: values[places] for name, values in found.items()}
