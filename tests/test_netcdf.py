"""NetCDF classic decoding: a hand-assembled file and a writer round trip."""

from __future__ import annotations

import struct

import numpy as np
import pytest

from thalassa.sources import netcdf as nc


def _name(s: str) -> bytes:
    b = s.encode()
    return struct.pack(">I", len(b)) + b + b"\0" * ((4 - len(b) % 4) % 4)


def _pad(b: bytes) -> bytes:
    return b + b"\0" * ((4 - len(b) % 4) % 4)


def write_classic(dims, variables, version=1) -> bytes:
    """A small classic NetCDF file: ``dims`` [(name, size)], ``variables``
    [(name, dim names, type code, numpy values, {attr: numpy values})]."""
    types = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
    header = b"CDF" + bytes([version]) + struct.pack(">I", 0)
    header += struct.pack(">II", 10, len(dims)) + b"".join(_name(n) + struct.pack(">I", s) for n, s in dims)
    header += struct.pack(">II", 0, 0)
    dim_ids = {n: i for i, (n, _) in enumerate(dims)}
    datas = [_pad(np.asarray(v, dtype=types[t]).tobytes()) for _, _, t, v, _ in variables]

    def var_block(offsets):
        out = struct.pack(">II", 11, len(variables))
        for (name, vdims, t, _, attrs), data, off in zip(variables, datas, offsets):
            out += _name(name) + struct.pack(">I", len(vdims)) + b"".join(struct.pack(">I", dim_ids[d]) for d in vdims)
            if attrs:
                out += struct.pack(">II", 12, len(attrs))
                for an, av in attrs.items():
                    arr = np.asarray(av, dtype=types[t])
                    out += _name(an) + struct.pack(">II", t, arr.size) + _pad(arr.tobytes())
            else:
                out += struct.pack(">II", 0, 0)
            out += struct.pack(">II", t, len(data))
            out += struct.pack(">Q" if version == 2 else ">I", off)
        return out

    size = len(header) + len(var_block([0] * len(variables)))
    offsets, pos = [], size
    for d in datas:
        offsets.append(pos)
        pos += len(d)
    return header + var_block(offsets) + b"".join(datas)


def profile_file(version=1) -> bytes:
    plat = np.array([[bytes([c]) for c in b"1000001 "], [bytes([c]) for c in b"1000002\0"]], dtype="S1")
    return write_classic(
        [("N_PROF", 2), ("N_LEVELS", 3), ("STRING8", 8)],
        [
            ("PLATFORM_NUMBER", ["N_PROF", "STRING8"], 2, plat, {}),
            ("CYCLE_NUMBER", ["N_PROF"], 4, [1, 2], {"_FillValue": [99999]}),
            ("DIRECTION", ["N_PROF"], 2, np.array([b"A", b"D"], dtype="S1"), {}),
            ("PRES", ["N_PROF", "N_LEVELS"], 5, [[1.5, 2.5, 99999.0], [4.0, 5.0, 6.0]], {"_FillValue": [99999.0]}),
            ("PRES_QC", ["N_PROF", "N_LEVELS"], 2, np.array([[b"1", b" ", b"4"], [b"1", b"1", b"1"]], dtype="S1"), {}),
        ],
        version,
    )


@pytest.mark.parametrize("version", [1, 2])
def test_round_trip(version):
    f = nc.parse(profile_file(version))
    assert [(d.name, d.size) for d in f.dimensions] == [("N_PROF", 2), ("N_LEVELS", 3), ("STRING8", 8)]
    by = {v.name: v for v in f.variables}
    joinable = nc.joinable_dimensions(f)
    assert joinable == {"STRING8"}
    assert nc.char_strings(by["PLATFORM_NUMBER"], True) == ["1000001", "1000002"]
    assert nc.char_strings(by["DIRECTION"], False) == ["A", "D"]
    assert nc.numeric_values(by["PRES"]) == [1.5, 2.5, None, 4.0, 5.0, 6.0]
    assert nc.char_strings(by["PRES_QC"], False) == ["1", "", "4", "1", "1", "1"]
    assert nc.first_numbers(by["PRES"]) == [1.5, 2.5, 99999.0, 4.0, 5.0]


def test_hand_assembled_scalar_file():
    # One scalar double variable, written byte by byte (CDF-1).
    buf = (b"CDF\x01" + b"\0\0\0\0" + b"\0\0\0\0\0\0\0\0" + b"\0\0\0\0\0\0\0\0"
           + b"\0\0\0\x0b\0\0\0\x01" + b"\0\0\0\x01x\0\0\0" + b"\0\0\0\0" + b"\0\0\0\0\0\0\0\0"
           + b"\0\0\0\x06" + b"\0\0\0\x08" + struct.pack(">I", 64) + struct.pack(">d", 26722.5))
    f = nc.parse(buf)
    assert f.variables[0].name == "x" and nc.numeric_values(f.variables[0]) == [26722.5]


@pytest.mark.parametrize("content,reason", [
    (b"", "empty"),
    (b"\x89HDF\r\n\x1a\n" + b"\0" * 20, "hdf5"),
    (b"CDF\x05" + b"\0" * 20, "unknown_format"),
    (b"not a netcdf file", "unknown_format"),
])
def test_unreadable(content, reason):
    with pytest.raises(nc.NetCDFError) as e:
        nc.parse(content)
    assert e.value.reason == reason


def test_truncated():
    buf = profile_file()
    with pytest.raises(nc.NetCDFError) as e:
        nc.parse(buf[:-10])
    assert e.value.reason == "truncated"
    with pytest.raises(nc.NetCDFError) as e:
        nc.parse(buf[:30])
    assert e.value.reason == "truncated"


def test_decode_in_spark(spark):
    from thalassa.operators import records as rec
    from thalassa.sources import archive as ar

    rows = [("file:/a/prof_files/R1_001.nc", "prof", "R1_001.nc", bytearray(profile_file())),
            ("file:/a/prof_files/bad.nc", "prof", "bad.nc", bytearray(b""))]
    files = spark.createDataFrame(rows, "path string, kind string, filename string, content binary")
    decoded = ar.decode_files(files)
    levels = rec.explode_levels(decoded).orderBy("record_idx", "n_levels").collect()
    assert [(r["platform_number"], r["cycle_number"], r["n_levels"], r["pres"], r["pres_qc"]) for r in levels] == [
        ("1000001", 1, 0, 1.5, "1"), ("1000001", 1, 1, 2.5, ""), ("1000001", 1, 2, None, "4"),
        ("1000002", 2, 0, 4.0, "1"), ("1000002", 2, 1, 5.0, "1"), ("1000002", 2, 2, 6.0, "1")]
    heads = rec.record_headers(decoded).orderBy("record_idx").collect()
    assert [(r["platform_number"], r["direction"]) for r in heads] == [("1000001", "A"), ("1000002", "D")]
    bad = ar.quarantine(decoded).collect()
    assert [(r["filename"], r["reason"]) for r in bad] == [("bad.nc", "empty")]
