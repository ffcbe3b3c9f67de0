"""Tile values: scaling, dense series, integer-array layouts, protobuf and vector encodings."""

import datetime as dt
import gzip

from pyspark.sql import functions as F
from tessera.operators import tiles as TL
from tessera.spec import DatasetSpec

UTC = dt.timezone.utc


def _cell_rows(spark):
    # One cell of tile 2/1/1: layer 0 has 1.5 on day 19723 and 2 on day 19725, layer 1 has 3 on day 19724.
    rows = [("a", 2, 5, 2340, 19723, 1.5), ("a", 2, 5, 2340, 19725, 2.0), ("b", 2, 5, 2340, 19724, 3.0)]
    return spark.createDataFrame(rows, "tag string, zoom int, pos long, cell int, day long, hours double")


def test_int_array_layouts(spark):
    tagged = _cell_rows(spark)
    spec = DatasetSpec("t")
    keys = ("zoom", "pos", "cell")
    one = TL.cell_series(TL.scaled_buckets(tagged.where("tag = 'a'"), keys, "day", [["a"]]), keys, "day", 1)
    assert TL.int_array_tiles(one, spec).first().data == [53, 71, 2340, 19723, 19725, 150, 0, 200]
    two = TL.cell_series(TL.scaled_buckets(tagged, keys, "day", [["a"], ["b"]]), keys, "day", 2)
    assert TL.int_array_tiles(two, spec).first().data == [53, 71, 2340, 19723, 19725, 150, 0, 0, 300, 200, 0]
    flat = TL.cell_totals(tagged.where("tag = 'a'"), keys, [["a"]])
    data = TL.int_array_tiles(flat, spec, with_time=False).first().data
    assert data == [53, 71, 2340, 350]
    assert bytes(TL.encode_int_arrays(spark.createDataFrame([(data,)], "data array<bigint>")).first().tile).hex() \
        == "0a063547a412de02"
    flat2 = TL.cell_totals(tagged, keys, [["a"], ["b"]])
    assert TL.int_array_tiles(flat2, spec, with_time=False).first().data == [53, 71, 2340, 350, 300]


def _decode_fields(buf, start=0, end=None):
    """(field, wire, value) triples of one protobuf message."""
    end = len(buf) if end is None else end
    out, pos = [], start
    while pos < end:
        key, pos = _varint(buf, pos)
        field, wire = key >> 3, key & 7
        if wire == 0:
            v, pos = _varint(buf, pos)
        elif wire == 1:
            v, pos = buf[pos:pos + 8], pos + 8
        elif wire == 2:
            n, pos = _varint(buf, pos)
            v, pos = buf[pos:pos + n], pos + n
        else:
            raise AssertionError(f"unexpected wire type {wire}")
        out.append((field, wire, v))
    return out


def _varint(buf, pos):
    shift = result = 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def test_dense_point_tiles_come_in_parts(spark, small):
    from tessera.operators.tiles import position_mvt
    from tessera.plans.datasets import AIS, dataset_levels, dataset_spec

    spec, levels = dataset_spec(spark, small, AIS), dataset_levels(spark, small, AIS, [0])
    sizes = {}
    for t in position_mvt(levels, AIS, spec.position_columns, spec, 200).collect():
        (_, _, layer), = _decode_fields(bytes(t.tile))
        sizes[t.pos, t.part] = sum(f == 2 for f, _, _ in _decode_fields(layer))
    assert sum(sizes.values()) == levels.count() > 200 >= max(sizes.values())
