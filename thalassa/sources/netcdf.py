"""Reading NetCDF classic files (CDF-1 and CDF-2) from their bytes.

This is the per-file codec that runs inside executor tasks: it turns one
file's bytes into its dimensions, global attributes and variables.  All
reshaping of the decoded values into tables happens afterwards in Spark.

Format (big-endian throughout, every field padded to 4 bytes)::

    file    = 'C' 'D' 'F' version numrecs dim_list gatt_list var_list data
    list    = ABSENT (two zero words) | tag nelems element*
    dim     = name length                 (length 0: the unlimited dimension)
    attr    = name nc_type nelems values
    var     = name ndims dimid* vatt_list nc_type vsize begin
              (begin is 4 bytes in CDF-1, 8 bytes in CDF-2)

Record variables (first dimension unlimited) are interleaved: record ``r``
of variable ``v`` starts at ``begin_v + r * record_size``.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass, field

import numpy as np

HDF5_SIGNATURE = b"\x89HDF\r\n\x1a\n"

# NetCDF classic external types: code -> (name, numpy dtype, size in bytes).
NC_TYPES = {
    1: ("byte", ">i1", 1),
    2: ("char", "S1", 1),
    3: ("short", ">i2", 2),
    4: ("int", ">i4", 4),
    5: ("float", ">f4", 4),
    6: ("double", ">f8", 8),
}
NC_DIMENSION, NC_VARIABLE, NC_ATTRIBUTE = 10, 11, 12
STREAMING = 0xFFFFFFFF


class NetCDFError(Exception):
    """A file that is not complete NetCDF classic; ``reason`` is one of
    ``empty``, ``hdf5``, ``unknown_format`` or ``truncated``."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}" if detail else reason)
        self.reason = reason
        self.detail = detail


@dataclass
class Attribute:
    name: str
    nc_type: str
    values: object  # str for char attributes, numpy array otherwise


@dataclass
class Variable:
    name: str
    nc_type: str
    dims: list[str]
    shape: list[int]
    attributes: list[Attribute]
    data: np.ndarray = field(repr=False)

    def attribute(self, name: str):
        for a in self.attributes:
            if a.name == name:
                return a.values
        return None


@dataclass
class Dimension:
    name: str
    size: int
    is_unlimited: bool


@dataclass
class NetCDFFile:
    version: int
    num_records: int
    dimensions: list[Dimension]
    attributes: list[Attribute]
    variables: list[Variable]


class _Reader:
    def __init__(self, buf: bytes, version: int):
        self.buf = buf
        self.pos = 4
        self.offset_size = 8 if version == 2 else 4

    def take(self, n: int) -> bytes:
        end = self.pos + n
        if n < 0 or end > len(self.buf):
            raise NetCDFError("truncated", f"header needs byte {end} of {len(self.buf)}")
        out = self.buf[self.pos:end]
        self.pos = end
        return out

    def u32(self) -> int:
        return struct.unpack(">I", self.take(4))[0]

    def offset(self) -> int:
        return struct.unpack(">Q" if self.offset_size == 8 else ">I", self.take(self.offset_size))[0]

    def padded(self, n: int) -> bytes:
        out = self.take(n)
        self.take((4 - n % 4) % 4)
        return out

    def name(self) -> str:
        return self.padded(self.u32()).decode("utf-8", "replace")

    def list_header(self, tag: int) -> int:
        found, n = self.u32(), self.u32()
        if found == 0 and n == 0:
            return 0
        if found != tag:
            raise NetCDFError("unknown_format", f"expected list tag {tag}, found {found}")
        return n

    def attributes(self) -> list[Attribute]:
        out = []
        for _ in range(self.list_header(NC_ATTRIBUTE)):
            name = self.name()
            code, n = self.u32(), self.u32()
            if code not in NC_TYPES:
                raise NetCDFError("unknown_format", f"attribute type {code}")
            type_name, dtype, size = NC_TYPES[code]
            raw = self.padded(n * size)
            if type_name == "char":
                values: object = raw.decode("utf-8", "ignore").rstrip("\x00")
            else:
                values = np.frombuffer(raw, dtype=dtype)
            out.append(Attribute(name, type_name, values))
        return out


def parse(buf: bytes) -> NetCDFFile:
    """Decode a whole file; raises :class:`NetCDFError` for anything else."""
    if buf is None or len(buf) == 0:
        raise NetCDFError("empty")
    if buf[:8] == HDF5_SIGNATURE:
        raise NetCDFError("hdf5", "HDF5-based NetCDF-4 is not classic NetCDF")
    if len(buf) < 4 or buf[:3] != b"CDF" or buf[3] not in (1, 2):
        raise NetCDFError("unknown_format", "no CDF-1 or CDF-2 signature")
    version = buf[3]
    r = _Reader(buf, version)
    numrecs = r.u32()

    dims: list[tuple[str, int]] = []
    for _ in range(r.list_header(NC_DIMENSION)):
        dims.append((r.name(), r.u32()))
    gatts = r.attributes()

    raw_vars = []
    for _ in range(r.list_header(NC_VARIABLE)):
        name = r.name()
        ndims = r.u32()
        dimids = [r.u32() for _ in range(ndims)]
        for d in dimids:
            if d >= len(dims):
                raise NetCDFError("unknown_format", f"variable {name} uses dimension id {d}")
        vatts = r.attributes()
        code = r.u32()
        if code not in NC_TYPES:
            raise NetCDFError("unknown_format", f"variable type {code}")
        vsize = r.u32()
        begin = r.offset()
        raw_vars.append((name, dimids, vatts, code, vsize, begin))

    def is_record(dimids: list[int]) -> bool:
        return bool(dimids) and dims[dimids[0]][1] == 0

    record_vars = [v for v in raw_vars if is_record(v[1])]
    slab = {}
    for v in raw_vars:
        _, dimids, _, code, _, _ = v
        inner = dimids[1:] if is_record(dimids) else dimids
        slab[v[0]] = math.prod(dims[d][1] for d in inner) * NC_TYPES[code][2]
    if len(record_vars) == 1:
        record_size = slab[record_vars[0][0]]
    else:
        record_size = sum(v[4] for v in record_vars)

    if numrecs == STREAMING:
        if record_vars and record_size:
            start = min(v[5] for v in record_vars)
            numrecs = max(0, (len(buf) - start) // record_size)
        else:
            numrecs = 0

    variables = []
    for name, dimids, vatts, code, _, begin in raw_vars:
        type_name, dtype, size = NC_TYPES[code]
        shape = [numrecs if dims[d][1] == 0 else dims[d][1] for d in dimids]
        if is_record(dimids):
            per = slab[name]
            last = begin + (numrecs - 1) * record_size + per if numrecs else begin
            if last > len(buf):
                raise NetCDFError("truncated", f"variable {name} needs byte {last} of {len(buf)}")
            chunks = [buf[begin + i * record_size: begin + i * record_size + per] for i in range(numrecs)]
            raw = b"".join(chunks)
        else:
            nbytes = math.prod(shape) * size
            if begin + nbytes > len(buf):
                raise NetCDFError("truncated", f"variable {name} needs byte {begin + nbytes} of {len(buf)}")
            raw = buf[begin:begin + nbytes]
        data = np.frombuffer(raw, dtype=dtype).reshape(shape) if shape else np.frombuffer(raw, dtype=dtype)[:1].reshape(())
        variables.append(Variable(name, type_name, [dims[d][0] for d in dimids], shape, vatts, data))

    dimensions = [Dimension(n, numrecs if s == 0 else s, s == 0) for n, s in dims]
    return NetCDFFile(version, numrecs, dimensions, gatts, variables)


# ------------------------------------------------------------- value helpers


def clean_str(s: str) -> str:
    """Strip whitespace, then NULs."""
    return s.strip().strip("\x00")


def joinable_dimensions(f: NetCDFFile) -> set[str]:
    """Dimensions used only as the last dimension of char variables: their
    characters are joined into strings."""
    out = set()
    for d in f.dimensions:
        users = [v for v in f.variables if d.name in v.dims]
        if users and all(v.nc_type == "char" and v.dims[-1] == d.name for v in users):
            out.add(d.name)
    return out


def char_strings(v: Variable, join: bool) -> list[str]:
    """Text of a char variable in row-major order, decoded as UTF-8 with
    invalid bytes dropped and cleaned; joined along the last dimension when
    ``join``."""
    if v.data.ndim == 0:
        return [clean_str(v.data.item().decode("utf-8", "ignore"))]
    if join:
        rows = v.data.reshape(-1, v.shape[-1]) if v.shape[-1] > 0 else np.empty((math.prod(v.shape[:-1]), 0), "S1")
        return [clean_str(b"".join(row.tolist()).decode("utf-8", "ignore")) for row in rows]
    return [clean_str(c.decode("utf-8", "ignore")) for c in v.data.reshape(-1).tolist()]


def first_texts(v: Variable, limit: int = 5) -> list[str]:
    """Up to ``limit`` strings joined along the last dimension, trailing blanks
    and NULs removed; a scalar char gives its one character."""
    if v.data.ndim == 0:
        return [v.data.item().decode("utf-8", "ignore")]
    if v.shape[-1] == 0:
        return [""] * min(limit, math.prod(v.shape[:-1]))
    rows = v.data.reshape(-1, v.shape[-1])[:limit]
    return [b"".join(row.tolist()).decode("utf-8", "ignore").rstrip(" \x00") for row in rows]


def numeric_values(v: Variable) -> list:
    """Row-major values as floats; ``_FillValue`` and NaN become None, then
    ``scale_factor`` and ``add_offset`` apply when present."""
    flat = v.data.reshape(-1)
    values = flat.astype(np.float64)
    mask = np.isnan(values)
    fill = v.attribute("_FillValue")
    if fill is not None and not isinstance(fill, str) and len(fill):
        mask |= flat == np.asarray(fill[0]).astype(flat.dtype)
    scale = v.attribute("scale_factor")
    if scale is not None and not isinstance(scale, str) and len(scale):
        values = values * float(scale[0])
    offset = v.attribute("add_offset")
    if offset is not None and not isinstance(offset, str) and len(offset):
        values = values + float(offset[0])
    out = values.tolist()
    if mask.any():
        for i in np.flatnonzero(mask).tolist():
            out[i] = None
    return out


def first_numbers(v: Variable, limit: int = 5) -> list[float]:
    return v.data.reshape(-1)[:limit].astype(np.float64).tolist()
