import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id

from ledgerloom.llm import tasks
from ledgerloom.llm.groups import collect_most_frequent, split_by_presence
from ledgerloom.llm.words import WordCache, Words
from ledgerloom.operators.salting import filter_groups
from tests.llm.support import EDGE_CASE_TEXTS, words_of
from tests.support import configured, rows_of


def test_words_split_only_on_ascii_whitespace():
    words = Words.of_texts(
        pa.array(["skipped", *(text or "" for text in EDGE_CASE_TEXTS)])[1:]
    )
    decoded = np.array([word.decode() for word in words.distinct.to_pylist()], object)[
        words.codes
    ]
    actual = [part.tolist() for part in np.split(decoded, words.offsets[1:-1])]
    assert actual == list(map(words_of, EDGE_CASE_TEXTS))


def test_batch_slicing_preserves_rows_and_limits_batch_size():
    texts = ["", "a" * 50, "b", "", "c" * 9, "d" * 9, ""]
    batches = list(tasks.slice_text_batches([pa.record_batch({"text": texts})], 10))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(len("".join(batch["text"].to_pylist()[:-1])) < 10 for batch in batches)


def test_full_word_cache_evicts_rare_words_and_encodes_correctly():
    cache_misses = []

    def encode(words: pa.Array) -> pa.ListArray:
        cache_misses.extend(words.to_pylist())
        return pa.array(map(list, words.to_pylist()), pa.list_(pa.int32()))

    cache = WordCache(encode, capacity=200)
    for i in range(50):
        ids, offsets = cache.encode(Words.of_texts(pa.array([f"the w{i} the", ""])))
        assert bytes(ids.tolist()) == b"thew%dthe" % i
        assert offsets.tolist() == [0, len(ids), len(ids)]
    cache.encode(Words.of_texts(pa.array(["w25"])))
    assert (cache_misses.count(b"the"), cache_misses.count(b"w25")) == (1, 2)


def test_collect_most_frequent_never_exceeds_limit(spark):
    counts_df = spark.createDataFrame(
        list(zip("abcde", [9, 5, 5, 5, 1])), "key string, count long"
    )
    assert collect_most_frequent(counts_df, 3)["key"].to_pylist() == ["a"]
    assert collect_most_frequent(counts_df, 4)["key"].to_pylist() == [
        "a",
        "b",
        "c",
        "d",
    ]


def test_skewed_group_is_spread_across_partitions(spark):
    df = spark.range(4000).withColumn("key", least("id", lit(100)))
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, shuffle_join_conf):
        filtered_df = filter_groups(
            df, ["key"], "id", col("size") > 1, size=F.count("*")
        )
        partition_counts = rows_of(
            filtered_df.groupBy(spark_partition_id(), "size").count(), "size", "count"
        )
    assert sum(count for _, count in partition_counts) == 3900
    assert all(size == 3900 and count < 1000 for size, count in partition_counts)


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.groups.FILTER_WORDS", 16)
    absent, candidates = map(
        rows_of, split_by_presence(spark.range(2000), spark.range(100), ["id"])
    )
    assert sorted(absent + candidates) == rows_of(spark.range(2000))
    assert min(absent) >= (100,) and 100 < len(candidates) < 200
