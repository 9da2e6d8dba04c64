"""Hash-based transforms against a plain-Python CRC-32, approximations against exact counts."""

import math
import zlib
from decimal import Decimal

from pyspark.sql import functions as F

from shelfmark.operators import approx, transforms
from shelfmark.sources.star import Star


def _crc(shop_id, salt):
    return zlib.crc32(f"{shop_id}{salt}".encode("utf-8"))


def test_hash_uniform_matches_zlib(spark, sf0001):
    shops = Star.read(spark, sf0001).shops
    got = {r.shop_id: r.u for r in transforms.hash_uniform(shops).collect()}
    assert got and all(got[s] == Decimal(_crc(s, "channel") % 10000) / 10000 for s in got)
    assert all(Decimal(0) <= u < 1 for u in got.values())


def test_weighted_assign_labels_and_buckets(spark, sf0001):
    shops = Star.read(spark, sf0001).shops
    cuts = [0.34, 0.58, 0.76, 0.90, 0.97]
    for r in transforms.weighted_assign(shops).collect():
        u = (_crc(r.shop_id, "segment") % 10000) / 10000
        assert r.label == next((i + 1 for i, c in enumerate(cuts) if u < c), 6)
        assert r.bucket == 1 + math.floor(u ** 2.2 * 320) and 1 <= r.bucket <= 320


def test_hash_sample_takes_the_smallest_crcs(spark, sf0001):
    shops = Star.read(spark, sf0001).shops
    ids = [r.shop_id for r in shops.collect()]
    want = sorted(ids, key=lambda s: (_crc(s, "sample"), s))[:20]
    got = transforms.hash_sample(shops, n=20).collect()
    assert [r.shop_id for r in got] == want and [r.rank for r in got] == list(range(1, 21))
    assert len(transforms.hash_sample(shops, n=10**6).collect()) == len(ids)


def test_expand_units_row_count_is_the_sum_of_positive_quantities(spark, sf0001):
    lines = Star.read(spark, sf0001).lines
    total = lines.filter(F.col("quantity") >= 1).agg(F.sum("quantity")).collect()[0][0]
    assert transforms.expand_units(lines).count() == total
