from recengine.llm.common import stored


def test_stored_texts_are_packed_well(spark):
    """A stored text takes much less disk than with the default compression."""
    texts = spark.range(3000).selectExpr("id", "concat_ws(' ', transform(sequence(1, 60), i -> concat('word', pmod(xxhash64(id, i), 500)))) AS text")
    kept = stored(texts, "texts")
    assert sorted(kept.collect()) == sorted(texts.collect())
    assert all(f.endswith(".zstd.parquet") for f in kept.inputFiles())
