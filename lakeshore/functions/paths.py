"""File-system path expressions: parents, segments, prefixes and partition maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parent_dir(path: Column) -> Column:
    """The path up to its last '/', without that slash ('' for a file at the root)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def path_segments(path: Column) -> Column:
    """Segments of an absolute path, without the leading empty one."""
    return F.split(F.regexp_replace(path, r"^/", ""), "/")


def in_prefix(path: Column, prefix: str) -> Column:
    """Whole-segment prefix match: '/datasets' matches '/datasets/x' but not '/datasets_processed'."""
    p = prefix.rstrip("/")
    return (path == F.lit(p)) | path.startswith(p + "/")


def file_name(path: Column) -> Column:
    return F.element_at(path_segments(path), -1)


def extension(name: Column) -> Column:
    """Text after the last '.', or null when the name has no dot."""
    return F.when(name.contains("."), F.substring_index(name, ".", -1))


def partition_map(path: Column) -> Column:
    """``key=value`` directory segments as a map, split at the first '='.

    A key repeated along the path keeps its first (outermost) value, so the map is
    always well formed.
    """
    segs = path_segments(path)
    dirs = F.slice(segs, 1, F.greatest(F.size(segs) - 1, F.lit(0)))
    kv = F.filter(dirs, lambda s: s.contains("="))
    entries = F.transform(kv, lambda s: F.struct(F.substring_index(s, "=", 1).alias("k"),
                                                 F.regexp_extract(s, r"^[^=]*=(.*)$", 1).alias("v")))
    keys = F.transform(entries, lambda e: e["k"])
    first = F.filter(entries, lambda e, i: F.array_position(keys, e["k"]) == i + 1)
    return F.map_from_entries(first)
