"""Every stage on documents with odd rows: columns stay, and each decision takes effect."""

from __future__ import annotations

import random

import corpus
import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_one_after_another(spark, scratch):
    rnd = random.Random(9)
    good = [(1000 + i, corpus.sentence(rnd, 60), "en", f"s{i % 3}", None, None, None) for i in range(40)]
    bad = [(2000 + i, corpus.sentence(rnd, 60).upper().replace(" ", "### "), "en", "s1", None, None, None) for i in range(20)]
    good[0] = (1000, good[0][1] + " token = 0123456789abcdef0123456789abcdef", *good[0][2:])  # made up for the test
    copy = (3000, good[1][1], *good[1][2:])
    docs = corpus.frame(spark, [*good, *bad, copy, copy, *corpus.rows()])
    spark.createDataFrame([(r[0], int(r[0] < 2000)) for r in good + bad], "doc_id bigint, quality int").write.parquet(scratch + "/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{len(kept)}")
        before, docs = docs, spark.read.parquet(f"{scratch}/{len(kept)}")
        kept[name] = docs.collect()
        if name != "best-fit packing":
            assert docs.dtypes == before.dtypes
    quality, near, clean, mixed, packed = kept.values()
    ids = [r.doc_id for r in near]
    assert not {r[0] for r in bad} & {r.doc_id for r in quality} and {r[0] for r in good} <= {r.doc_id for r in quality}
    assert 3000 in {r.doc_id for r in quality} and 3000 not in ids and ids.count(1001) == 1
    assert len(clean) == len(near) and next(r.text for r in clean if r.doc_id == 1000).endswith(" [SECRET]")
    assert {r.text for r in mixed} <= {r.text for r in clean} and {r.doc_id for r in packed} == {r.doc_id for r in mixed}
