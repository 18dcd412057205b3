import os

import pytest
from pyspark.sql import functions as F

from innsight.llm import sharding


def texts(spark, first, last, words):
    return spark.range(first, last).select(F.col("id").alias("doc_id"), F.expr(f"repeat('word ', cast({words} as int))").alias("text"))


def placed(docs, folder, shards):
    """The shard of each slot that has documents, and the bytes of each shard."""
    rows = sharding.shard_documents(docs, folder, shards, 256).select("virtual_slot", "shard", "text").collect()
    sizes = {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + len(r.text or "") + 1
    assert len(rows) == docs.count()
    return {r.virtual_slot: r.shard for r in rows}, sizes


def test_a_stored_map_is_edited_not_replaced(spark, tmp_path):
    folder = str(tmp_path / "map")
    docs = texts(spark, 0, 3000, "1 + id % 50")
    first, sizes = placed(docs, folder, 4)
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values())
    same, _ = placed(docs, folder, 4)
    assert same == first

    grown = docs.unionByName(texts(spark, 3000, 3200, "1 + id % 90"))
    second, sizes = placed(grown, folder, 4)
    assert max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values())
    assert 0 < sum(second[s] != shard for s, shard in first.items()) < 0.1 * len(first)

    third, sizes = placed(grown, folder, 5)  # a fifth shard takes about a fifth of the slots
    assert sorted(sizes) == [0, 1, 2, 3, 4] and max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values())
    assert sum(third[s] != shard for s, shard in second.items()) < 0.3 * len(second)

    fourth, sizes = placed(grown, folder, 3)
    assert sorted(sizes) == [0, 1, 2] and max(sizes.values()) - min(sizes.values()) < 0.01 * sum(sizes.values())
    assert sorted(os.listdir(folder)) == [f"version={v}" for v in range(6)]
    with pytest.raises(ValueError, match="256 slots"):
        sharding.shard_documents(docs, folder, 3, 128)


def test_a_stopped_write_is_passed_over(spark, tmp_path):
    folder = tmp_path / "map"
    docs = texts(spark, 0, 500, "1 + id % 7")
    first, _ = placed(docs, str(folder), 2)
    (folder / "version=2").mkdir()
    assert placed(docs, str(folder), 2)[0] == first
    assert (folder / "version=3" / "_SUCCESS").exists()


def test_documents_without_rows_or_ids(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, shard string")
    assert placed(none, str(tmp_path / "none"), 4) == ({}, {})
    odd = spark.createDataFrame([(None, None, "x"), (None, "a", "x"), (1, "", None), (1, "", None)], none.schema)
    slots, sizes = placed(odd, str(tmp_path / "odd"), 4)
    assert len(slots) == 2 and sum(sizes.values()) == 5
